-- uses: store_new_vs_returning, holdout_market_names
WITH zmap AS (
    SELECT zip_code, MAX(dma_description) AS dma_description
    FROM zip_markets WHERE dma_description IS NOT NULL GROUP BY zip_code
), stores AS (
    SELECT DISTINCT location_id, region,
           CASE WHEN city = 'Miami' THEN 'Miami' ELSE region END AS store_region, zip
    FROM locations
    WHERE country IN ('US', 'United States') AND region IS NOT NULL
), sm AS (
    SELECT s.location_id, s.region, s.store_region, z.dma_description
    FROM stores s JOIN zmap z ON lpad(trim(z.zip_code), 5, '0') = lpad(s.zip, 5, '0')
), rows AS (
    SELECT sd.fiscal_year, sd.day, sm.region, sm.store_region, sm.dma_description AS dma_region,
           sd.traffic, sd.net_sales, sd.total_orders, n.new_customers, n.returning_customers
    FROM store_daily sd
    JOIN sm ON sm.location_id = sd.location_id
    LEFT JOIN store_new_vs_returning n ON n.location_id = sd.location_id AND n.order_date = sd.day
    WHERE sd.day BETWEEN DATE '2025-05-04' AND DATE '2025-06-02'
       OR sd.day BETWEEN DATE '2024-05-05' AND DATE '2024-06-03'
)
SELECT fiscal_year, day, region, store_region, dma_region,
       CAST(SUM(COALESCE(traffic, 0)) AS BIGINT) AS total_traffic,
       CAST(SUM(COALESCE(net_sales, 0)) AS DECIMAL(18,2)) AS total_revenue,
       CAST(SUM(COALESCE(total_orders, 0)) AS BIGINT) AS total_orders,
       CAST(SUM(COALESCE(new_customers, 0)) AS BIGINT) AS total_new_customers,
       CAST(SUM(COALESCE(returning_customers, 0)) AS BIGINT) AS total_returning_customers,
       CAST(CASE WHEN dma_region IN (SELECT name FROM holdout_market_names) THEN 1 ELSE 0 END AS INTEGER)
           AS holdout_signal
FROM rows
GROUP BY fiscal_year, day, region, store_region, dma_region
