-- uses: geo_holdout_rollups
SELECT * FROM geo_holdout_rollups WHERE dma_region = 'All Control'
