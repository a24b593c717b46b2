-- uses: store_markets, store_new_vs_returning, holdout_market_names
WITH rows AS (
    SELECT sd.fiscal_year, sd.fiscal_week, sd.day, sm.dma_description AS dma_region, sm.store_region,
           sd.traffic, sd.total_orders, sd.net_sales, n.new_customers, n.returning_customers
    FROM store_daily sd
    JOIN store_markets sm ON sm.location_id = sd.location_id
    LEFT JOIN store_new_vs_returning n ON n.location_id = sd.location_id AND n.order_date = sd.day
    WHERE sd.day >= DATE '2025-06-03' OR sd.day BETWEEN DATE '2024-06-04' AND DATE '2024-08-04'
), agg AS (
    SELECT fiscal_year, fiscal_week, day, dma_region, store_region,
           COALESCE(SUM(traffic), 0) AS traffic,
           SUM(total_orders) AS orders,
           SUM(net_sales) AS revenue,
           COALESCE(SUM(new_customers), 0) AS new_customers,
           COALESCE(SUM(returning_customers), 0) AS returning_customers
    FROM rows
    GROUP BY fiscal_year, fiscal_week, day, dma_region, store_region
)
SELECT fiscal_year, fiscal_week, CAST(dayofweek(day) AS INTEGER) AS day_of_week, day,
       strftime(CASE WHEN fiscal_year = 2025 THEN day ELSE day + 364 END, '%Y-%m-%d') AS date_label,
       dma_region, store_region, 'daily' AS period, 'retail' AS channel,
       CASE WHEN fiscal_year = 2025 THEN 'current' ELSE 'yoy' END AS yoy_flag,
       CAST(traffic AS DECIMAL(38,10)) AS traffic,
       CAST(CASE WHEN traffic = 0 THEN NULL
                 ELSE ((200 * COALESCE(orders, 0) + traffic) // (2 * traffic)) / 100 END AS DECIMAL(38,10))
           AS conversion_rate,
       CASE WHEN orders = 0 OR orders IS NULL THEN NULL ELSE CAST(revenue AS DOUBLE) / orders END AS aov,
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
