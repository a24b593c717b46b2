SELECT lpad(trim(zip_code), 5, '0') AS zip_key,
       COUNT(*) AS row_count,
       COUNT(DISTINCT dma_description) AS markets,
       COUNT(DISTINCT zip_code) AS spellings,
       MIN(dma_description) AS first_market,
       MAX(dma_description) AS last_market
FROM zip_markets
GROUP BY lpad(trim(zip_code), 5, '0')
HAVING COUNT(*) > 1
