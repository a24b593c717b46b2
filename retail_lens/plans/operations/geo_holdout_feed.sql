-- uses: focus_regions, geo_holdout_rollups
SELECT *, TIMESTAMP '2025-07-30 05:00:00' AS last_refreshed_at FROM focus_regions
UNION ALL
SELECT *, TIMESTAMP '2025-07-30 05:00:00' AS last_refreshed_at FROM geo_holdout_rollups
