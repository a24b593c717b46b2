-- uses: geo_holdout_panel_exact, national_daily_traffic
-- Holdout, control and national roll-ups; pre-test figures divide window totals by 29.
-- Rounding is half up on exact values, with integer arithmetic on cents and counts.
WITH arms AS (
    SELECT fiscal_year, fiscal_week, day_of_week, day, date_label, period, channel, yoy_flag,
           CASE WHEN holdout_signal = 1 THEN 'All Hold Out' ELSE 'All Control' END AS label,
           SUM(CAST(traffic AS DECIMAL(38,2))) AS t,
           SUM(CAST(orders AS DECIMAL(38,2))) AS o,
           SUM(CAST(revenue AS DECIMAL(38,2))) AS r,
           SUM(CAST(new_customers AS DECIMAL(38,2))) AS n,
           SUM(CAST(returning_customers AS DECIMAL(38,2))) AS rc,
           SUM(CAST(total_traffic AS HUGEINT)) AS tt,
           SUM(CAST(total_revenue AS DECIMAL(38,2))) AS tr,
           SUM(CAST(total_orders AS HUGEINT)) AS tor,
           SUM(CAST(total_new_customers AS HUGEINT)) AS tn,
           SUM(CAST(total_returning_customers AS HUGEINT)) AS trc,
           AVG(holdout_signal) AS hs
    FROM geo_holdout_panel_exact
    GROUP BY fiscal_year, fiscal_week, day_of_week, day, date_label, period, channel, yoy_flag,
             CASE WHEN holdout_signal = 1 THEN 'All Hold Out' ELSE 'All Control' END
    UNION ALL
    SELECT fiscal_year, fiscal_week, day_of_week, day, date_label, period, channel, yoy_flag,
           'National' AS label,
           SUM(CAST(traffic AS DECIMAL(38,2))) AS t,
           SUM(CAST(orders AS DECIMAL(38,2))) AS o,
           SUM(CAST(revenue AS DECIMAL(38,2))) AS r,
           SUM(CAST(new_customers AS DECIMAL(38,2))) AS n,
           SUM(CAST(returning_customers AS DECIMAL(38,2))) AS rc,
           SUM(CAST(total_traffic AS HUGEINT)) AS tt,
           SUM(CAST(total_revenue AS DECIMAL(38,2))) AS tr,
           SUM(CAST(total_orders AS HUGEINT)) AS tor,
           SUM(CAST(total_new_customers AS HUGEINT)) AS tn,
           SUM(CAST(total_returning_customers AS HUGEINT)) AS trc,
           AVG(holdout_signal) AS hs
    FROM geo_holdout_panel_exact
    GROUP BY fiscal_year, fiscal_week, day_of_week, day, date_label, period, channel, yoy_flag
)
SELECT a.fiscal_year, a.fiscal_week, a.day_of_week, a.day, a.date_label,
       a.label AS dma_region, a.label AS store_region, a.period, a.channel, a.yoy_flag,
       CAST(CASE WHEN a.label = 'National' AND a.channel = 'digital' THEN COALESCE(v.visits, 0)
                 WHEN a.period = 'pre-test' THEN ((200 * a.tt + 29) // 58) / 100
                 ELSE ROUND(a.t, 2) END AS DOUBLE) AS traffic,
       CAST(CASE WHEN a.period = 'pre-test' THEN a.tor // 29 ELSE a.o END AS DOUBLE) AS orders,
       CAST(CASE WHEN a.label = 'National' THEN NULL
                 WHEN a.period = 'pre-test' THEN
                      CASE WHEN a.tt IS NULL OR a.tt = 0 THEN NULL
                           ELSE ((20000 * a.tor + a.tt) // (2 * a.tt)) / 10000 END
                 ELSE CASE WHEN a.t IS NULL OR a.t = 0 THEN NULL
                           ELSE ((20000 * CAST(a.o AS HUGEINT) + CAST(a.t AS HUGEINT))
                                 // (2 * CAST(a.t AS HUGEINT))) / 10000 END
            END AS DOUBLE) AS conversion_rate,
       CAST(CASE WHEN a.period = 'pre-test' THEN
                      CASE WHEN a.tor = 0 THEN NULL
                           ELSE ((2 * CAST(a.tr * 100 AS HUGEINT) + a.tor) // (2 * a.tor)) / 100 END
                 ELSE CASE WHEN a.o = 0 OR a.r IS NULL THEN NULL
                           ELSE ((2 * CAST(a.r * 100 AS HUGEINT) + CAST(a.o AS HUGEINT))
                                 // (2 * CAST(a.o AS HUGEINT))) / 100 END
            END AS DOUBLE) AS aov,
       CAST(CASE WHEN a.period = 'pre-test' THEN ((2 * CAST(a.tr * 100 AS HUGEINT) + 29) // 58) / 100
                 ELSE a.r END AS DOUBLE) AS revenue,
       CAST(CASE WHEN a.period = 'pre-test' THEN a.tn // 29 ELSE a.n END AS DOUBLE) AS new_customers,
       CAST(CASE WHEN a.period = 'pre-test' THEN a.trc // 29 ELSE a.rc END AS DOUBLE) AS returning_customers,
       CAST(a.hs AS DOUBLE) AS holdout_signal
FROM arms a
LEFT JOIN national_daily_traffic v ON v.date = a.day
