-- uses: digital_pre_test_daily, holdout_market_names
SELECT fiscal_year, -1 AS fiscal_week, -1 AS day_of_week,
       CASE WHEN fiscal_year = 2025 THEN DATE '2025-06-01' ELSE DATE '2024-06-01' END AS day,
       '2025-06-01' AS date_label,
       dma_region, 'empty' AS store_region, 'pre-test' AS period, 'digital' AS channel,
       CASE WHEN fiscal_year = 2025 THEN 'current' ELSE 'yoy' END AS yoy_flag,
       CAST(NULL AS DECIMAL(38,10)) AS traffic,
       CAST(NULL AS DECIMAL(38,10)) AS conversion_rate,
       AVG(aov) AS aov,
       AVG(revenue) AS revenue,
       AVG(orders) AS orders,
       AVG(new_customers) AS new_customers,
       AVG(returning_customers) AS returning_customers,
       CAST(NULL AS DECIMAL(38,10)) AS total_traffic,
       CAST(SUM(CAST(revenue AS DECIMAL(38,2))) AS DECIMAL(38,10)) AS total_revenue,
       CAST(SUM(orders) AS DECIMAL(38,10)) AS total_orders,
       CAST(SUM(new_customers) AS DECIMAL(38,10)) AS total_new_customers,
       CAST(SUM(returning_customers) AS DECIMAL(38,10)) AS total_returning_customers,
       CAST(CASE WHEN dma_region IN (SELECT name FROM holdout_market_names) THEN 1 ELSE 0 END AS INTEGER)
           AS holdout_signal
FROM digital_pre_test_daily
GROUP BY fiscal_year, dma_region
