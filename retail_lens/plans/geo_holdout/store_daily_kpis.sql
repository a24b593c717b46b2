-- uses: store_new_vs_returning
WITH d AS (SELECT DISTINCT * FROM store_daily),
r AS (
    SELECT location_id, MAX(CASE WHEN city = 'Miami' THEN 'Miami' ELSE region END) AS store_region
    FROM locations GROUP BY location_id
)
SELECT d.location_id, d.day, r.store_region, d.traffic, d.total_orders AS orders, d.net_sales,
       CASE WHEN d.traffic = 0 THEN NULL ELSE CAST(d.total_orders AS DOUBLE) / d.traffic END AS conversion_rate,
       CASE WHEN d.total_orders = 0 THEN NULL ELSE CAST(d.net_sales AS DOUBLE) / d.total_orders END AS aov,
       n.new_customers, n.returning_customers
FROM d
JOIN r ON r.location_id = d.location_id
LEFT JOIN store_new_vs_returning n ON n.location_id = d.location_id AND n.order_date = d.day
