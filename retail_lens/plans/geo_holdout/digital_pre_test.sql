-- uses: digital_pre_test_exact
SELECT fiscal_year, fiscal_week, day_of_week, day, date_label, dma_region, store_region, period, channel,
       yoy_flag,
       CAST(traffic AS DOUBLE) AS traffic, CAST(conversion_rate AS DOUBLE) AS conversion_rate,
       CAST(aov AS DOUBLE) AS aov, CAST(revenue AS DOUBLE) AS revenue, CAST(orders AS DOUBLE) AS orders,
       CAST(new_customers AS DOUBLE) AS new_customers,
       CAST(returning_customers AS DOUBLE) AS returning_customers,
       CAST(total_traffic AS DOUBLE) AS total_traffic, CAST(total_revenue AS DOUBLE) AS total_revenue,
       CAST(total_orders AS DOUBLE) AS total_orders,
       CAST(total_new_customers AS DOUBLE) AS total_new_customers,
       CAST(total_returning_customers AS DOUBLE) AS total_returning_customers,
       holdout_signal
FROM digital_pre_test_exact
