-- uses: price_test_daily, geo_holdout_feed, tagged_client_lines
SELECT 'price_test_daily' AS feed, (SELECT COUNT(*) FROM price_test_daily) AS row_count,
       TIMESTAMP '2025-07-30 12:00:00' AS as_of
UNION ALL
SELECT 'geo_holdout_feed', (SELECT COUNT(*) FROM geo_holdout_feed), TIMESTAMP '2025-07-30 12:00:00'
UNION ALL
SELECT 'tagged_client_lines', (SELECT COUNT(*) FROM tagged_client_lines), TIMESTAMP '2025-07-30 12:00:00'
