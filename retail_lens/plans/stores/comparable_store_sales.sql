WITH days AS (SELECT DISTINCT * FROM store_daily),
places AS (
    SELECT DISTINCT location_id, CASE WHEN region IS NOT NULL AND city = 'Miami' THEN city ELSE region END AS store_region
    FROM locations
),
matched AS (
    SELECT d.*, p.net_sales AS prior, store_region
    FROM days d
    LEFT JOIN places USING (location_id)
    LEFT JOIN days p ON p.location_id = d.location_id AND p.day = d.day - 364
)
SELECT fiscal_year, fiscal_week, store_region,
       sum(net_sales) AS all_net_sales,
       count(DISTINCT location_id) FILTER (prior IS NOT NULL) AS comparable_stores,
       count(*) FILTER (prior IS NOT NULL) AS comparable_days,
       coalesce(sum(net_sales) FILTER (prior IS NOT NULL), 0) AS comparable_net_sales,
       coalesce(sum(prior), 0) AS prior_net_sales,
       sum(net_sales) FILTER (prior IS NOT NULL)::DOUBLE / nullif(sum(prior), 0)::DOUBLE - 1 AS growth
FROM matched
GROUP BY fiscal_year, fiscal_week, store_region
