-- uses: order_markets, customer_first_purchase
WITH lines AS (
    SELECT l.fiscal_year, l.order_date AS day, m.dma_description AS dma_region, l.order_id, l.customer_id,
           l.gross_sales_usd - l.line_item_duties_usd - l.total_discounts_usd AS rev
    FROM omni_lines l
    JOIN order_markets m ON m.order_id = l.order_id
    WHERE l.is_domestic = TRUE AND l.digital_vs_retail = 'digital'
      AND (l.order_date BETWEEN DATE '2025-05-03' AND DATE '2025-06-01'
           OR l.order_date BETWEEN DATE '2024-05-04' AND DATE '2024-06-02')
)
SELECT x.fiscal_year, x.day, x.dma_region,
       CAST(SUM(x.rev) AS DOUBLE) / COUNT(DISTINCT x.order_id) AS aov,
       CAST(SUM(x.rev) AS DOUBLE) AS revenue,
       COUNT(DISTINCT x.order_id) AS orders,
       COUNT(DISTINCT CASE WHEN f.min_purchase_date = x.day THEN x.customer_id END) AS new_customers,
       COUNT(DISTINCT CASE WHEN f.min_purchase_date < x.day THEN x.customer_id END) AS returning_customers
FROM lines x
LEFT JOIN customer_first_purchase f ON f.customer_id = x.customer_id
GROUP BY x.fiscal_year, x.day, x.dma_region
