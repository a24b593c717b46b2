-- uses: geo_holdout_panel
SELECT fiscal_year, fiscal_week, day_of_week, day, date_label, dma_region, store_region, period, channel,
       yoy_flag, traffic, orders, conversion_rate, aov, revenue, new_customers, returning_customers,
       CAST(holdout_signal AS DOUBLE) AS holdout_signal
FROM geo_holdout_panel
WHERE (channel = 'retail'
       AND (store_region IN ('NYC', 'Miami') OR (store_region = 'LA' AND holdout_signal = 0)))
   OR (channel = 'digital' AND dma_region IN ('NEW YORK', 'LOS ANGELES', 'MIAMI - FT. LAUDERDALE'))
