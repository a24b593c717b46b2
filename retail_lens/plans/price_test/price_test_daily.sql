-- uses: orders_with_traffic
SELECT DISTINCT country, order_date, total_sessions, total_orders, total_units, total_revenue,
       CASE WHEN order_date < DATE '2025-04-10' THEN 'pre-test' ELSE 'test' END AS period,
       CASE WHEN country IN ('United States', 'South Korea') THEN country ELSE 'EU' END AS "group",
       TIMESTAMP '2025-07-30 05:00:00' AS last_refreshed_at
FROM orders_with_traffic
WHERE (order_date >= DATE '2025-02-27' AND order_date < DATE '2025-04-10')
   OR (order_date > DATE '2025-04-10' AND order_date <= DATE '2025-04-25')
ORDER BY order_date, total_orders DESC
