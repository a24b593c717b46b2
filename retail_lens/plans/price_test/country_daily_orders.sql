-- uses: country_code_map
SELECT od.attributed_country_code, m.country, od.order_date,
       CAST(SUM(od.orders) AS BIGINT) AS total_orders,
       CAST(SUM(od.revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST(SUM(od.product_qty) AS BIGINT) AS total_units
FROM orders_daily od
JOIN country_code_map m ON upper(m.country_code) = upper(od.attributed_country_code)
WHERE od.order_date >= DATE '2023-07-30'
  AND od.source_name_adj NOT IN ('retail', 'shopify_draft_order')
GROUP BY od.attributed_country_code, m.country, od.order_date
