-- uses: order_markets, customer_first_purchase, holdout_market_names
WITH lines AS (
    SELECT l.fiscal_year, l.fiscal_week, l.order_date AS day, m.dma_description AS dma_region,
           l.order_id, l.customer_id,
           l.gross_sales_usd - l.line_item_duties_usd - l.total_discounts_usd AS rev
    FROM omni_lines l
    JOIN order_markets m ON m.order_id = l.order_id
    WHERE l.is_domestic = TRUE AND l.digital_vs_retail = 'digital'
      AND (l.order_date >= DATE '2025-06-03' OR l.order_date BETWEEN DATE '2024-06-04' AND DATE '2024-08-04')
), agg AS (
    SELECT x.fiscal_year, x.fiscal_week, x.day, x.dma_region,
           SUM(x.rev) AS revenue,
           COUNT(DISTINCT x.order_id) AS orders,
           COUNT(DISTINCT CASE WHEN f.min_purchase_date = x.day THEN x.customer_id END) AS new_customers,
           COUNT(DISTINCT CASE WHEN f.min_purchase_date <> x.day THEN x.customer_id END) AS returning_customers
    FROM lines x
    LEFT JOIN customer_first_purchase f ON f.customer_id = x.customer_id
    GROUP BY x.fiscal_year, x.fiscal_week, x.day, x.dma_region
)
SELECT fiscal_year, fiscal_week, CAST(dayofweek(day) AS INTEGER) AS day_of_week, day,
       strftime(CASE WHEN fiscal_year = 2025 THEN day ELSE day + 364 END, '%Y-%m-%d') AS date_label,
       dma_region, 'empty' AS store_region, 'daily' AS period, 'digital' AS channel,
       CASE WHEN fiscal_year = 2025 THEN 'current' ELSE 'yoy' END AS yoy_flag,
       CAST(NULL AS DECIMAL(38,10)) AS traffic,
       CAST(NULL AS DECIMAL(38,10)) AS conversion_rate,
       CAST(revenue AS DOUBLE) / orders AS aov,
       CAST(revenue AS DECIMAL(38,10)) AS revenue,
       CAST(orders AS DECIMAL(38,10)) AS orders,
       CAST(new_customers AS DECIMAL(38,10)) AS new_customers,
       CAST(returning_customers AS DECIMAL(38,10)) AS returning_customers,
       CAST(0 AS DECIMAL(38,10)) AS total_traffic,
       CAST(0 AS DECIMAL(38,10)) AS total_revenue,
       CAST(0 AS DECIMAL(38,10)) AS total_orders,
       CAST(0 AS DECIMAL(38,10)) AS total_new_customers,
       CAST(0 AS DECIMAL(38,10)) AS total_returning_customers,
       CAST(CASE WHEN dma_region IN (SELECT name FROM holdout_market_names) THEN 1 ELSE 0 END AS INTEGER)
           AS holdout_signal
FROM agg
