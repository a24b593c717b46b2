-- uses: store_pre_test_daily
-- Rounded means use integer arithmetic: daily conversion in hundredths, then the mean to 4 places.
WITH d AS (
    SELECT *,
           CASE WHEN total_traffic <> 0
                THEN (200 * CAST(total_orders AS HUGEINT) + total_traffic) // (2 * CAST(total_traffic AS HUGEINT))
           END AS conv_hundredths
    FROM store_pre_test_daily
)
SELECT fiscal_year, -1 AS fiscal_week, -1 AS day_of_week,
       CASE WHEN fiscal_year = 2025 THEN DATE '2025-06-01' ELSE DATE '2024-06-01' END AS day,
       '2025-06-01' AS date_label,
       dma_region, store_region, 'pre-test' AS period, 'retail' AS channel,
       CASE WHEN fiscal_year = 2025 THEN 'current' ELSE 'yoy' END AS yoy_flag,
       CAST(((200 * SUM(CAST(total_traffic AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*))) / 100 AS DECIMAL(38,10))
           AS traffic,
       CAST(COALESCE(((200 * SUM(conv_hundredths) + COUNT(conv_hundredths))
                      // NULLIF(2 * COUNT(conv_hundredths), 0)) / 10000, 0) AS DECIMAL(38,10)) AS conversion_rate,
       COALESCE(AVG(CASE WHEN total_orders <> 0 THEN CAST(total_revenue AS DOUBLE) / total_orders END), 0) AS aov,
       AVG(total_revenue) AS revenue,
       AVG(total_orders) AS orders,
       AVG(total_new_customers) AS new_customers,
       AVG(total_returning_customers) AS returning_customers,
       CAST(SUM(total_traffic) AS DECIMAL(38,10)) AS total_traffic,
       CAST(SUM(total_revenue) AS DECIMAL(38,10)) AS total_revenue,
       CAST(SUM(total_orders) AS DECIMAL(38,10)) AS total_orders,
       CAST(SUM(total_new_customers) AS DECIMAL(38,10)) AS total_new_customers,
       CAST(SUM(total_returning_customers) AS DECIMAL(38,10)) AS total_returning_customers,
       MAX(holdout_signal) AS holdout_signal
FROM d
GROUP BY fiscal_year, dma_region, store_region
