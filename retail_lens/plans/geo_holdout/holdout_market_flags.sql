-- uses: holdout_market_names
SELECT DISTINCT dma_description,
       CAST(CASE WHEN dma_description IN (SELECT name FROM holdout_market_names) THEN 1 ELSE 0 END AS INTEGER)
           AS holdout_signal
FROM zip_markets
WHERE dma_description IS NOT NULL
