-- uses: trailing_lines_l12m
SELECT customer_id,
       CAST(SUM(COALESCE(gross_sales_usd, 0)) AS DECIMAL(18,2)) AS l12m_gross_sales,
       CAST(SUM(COALESCE(net_sales_usd, 0)) AS DECIMAL(18,2)) AS l12m_net_sales,
       COUNT(DISTINCT order_id) AS l12m_num_orders,
       CASE WHEN SUM(COALESCE(net_sales_usd, 0)) >= 10000 THEN 'Tier 3'
            WHEN SUM(COALESCE(net_sales_usd, 0)) >= 7000 THEN 'Tier 2'
            WHEN SUM(COALESCE(net_sales_usd, 0)) >= 5000 THEN 'Tier 1' END AS spend_level
FROM trailing_lines_l12m
WHERE customer_id IS NOT NULL
GROUP BY customer_id
