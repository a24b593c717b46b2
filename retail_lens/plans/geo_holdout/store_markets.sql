-- uses: holdout_market_names
WITH stores AS (
    SELECT DISTINCT location_id, region,
           CASE WHEN city = 'Miami' THEN 'Miami' ELSE region END AS store_region, zip
    FROM locations
    WHERE country IN ('US', 'United States') AND region IS NOT NULL
)
SELECT s.location_id, s.region, s.store_region, s.zip, z.dma_description,
       CAST(CASE WHEN z.dma_description IN (SELECT name FROM holdout_market_names) THEN 1 ELSE 0 END AS INTEGER)
           AS holdout_signal
FROM stores s
JOIN zip_markets z ON lpad(trim(z.zip_code), 5, '0') = lpad(s.zip, 5, '0')
WHERE z.dma_description IS NOT NULL
