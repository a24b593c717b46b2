SELECT DISTINCT country_code, country
FROM web_sessions
WHERE country IN ('Austria', 'Belgium', 'Croatia', 'Cyprus', 'Estonia', 'Finland', 'France',
                  'Germany', 'Greece', 'Italy', 'Latvia', 'Lithuania', 'Luxembourg', 'Malta',
                  'Netherlands', 'Portugal', 'Slovakia', 'Slovenia', 'Spain',
                  'South Korea', 'United States')
