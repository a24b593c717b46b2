-- uses: country_daily_orders, country_daily_traffic
SELECT o.attributed_country_code, t.country_code AS traffic_country_code, o.country, o.order_date,
       t.visits AS total_sessions, o.total_orders, o.total_units, o.total_revenue
FROM country_daily_orders o
LEFT JOIN country_daily_traffic t
  ON upper(t.country_code) = upper(o.attributed_country_code) AND t.date = o.order_date
