-- uses: price_test_daily
SELECT country, period, MAX("group") AS "group",
       COUNT(DISTINCT order_date) AS days,
       CAST(SUM(total_orders) AS BIGINT) AS total_orders,
       CAST(SUM(total_units) AS BIGINT) AS total_units,
       CAST(SUM(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST(COALESCE(SUM(total_sessions), 0) AS BIGINT) AS total_sessions,
       CASE WHEN COALESCE(SUM(total_sessions), 0) = 0 THEN NULL
            ELSE SUM(total_orders) / SUM(total_sessions) END AS orders_per_session
FROM price_test_daily
GROUP BY country, period
