SELECT session_date AS date, CAST(COALESCE(SUM(sessions), 0) AS BIGINT) AS visits
FROM web_sessions
WHERE session_date >= DATE '2023-07-30' AND country_code = 'us'
GROUP BY session_date
