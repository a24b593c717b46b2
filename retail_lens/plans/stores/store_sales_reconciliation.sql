WITH report AS (SELECT DISTINCT * FROM store_daily),
sales AS (
    SELECT location_id, order_date AS day, count(DISTINCT order_id) AS orders,
           sum(gross_sales_usd - total_discounts_usd - coalesce(line_item_duties_usd, 0)) AS net
    FROM (SELECT DISTINCT * FROM omni_lines)
    WHERE lower(trim(digital_vs_retail)) = 'retail'
    GROUP BY ALL
)
SELECT location_id, day, r.total_orders AS report_orders, coalesce(s.orders, 0) AS line_orders,
       r.net_sales AS report_net_sales, coalesce(s.net, 0) AS line_net_sales,
       CASE WHEN r.location_id IS NULL THEN 'no report'
            WHEN r.total_orders = coalesce(s.orders, 0) AND r.net_sales = coalesce(s.net, 0) THEN 'match'
            ELSE 'differs' END AS status
FROM report r
FULL JOIN sales s USING (location_id, day)
