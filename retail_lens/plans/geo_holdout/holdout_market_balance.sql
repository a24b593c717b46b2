-- uses: geo_holdout_panel_exact
WITH per_market AS (
    SELECT fiscal_year, channel, dma_region, holdout_signal,
           SUM(total_revenue) AS revenue, SUM(total_orders) AS orders, SUM(total_traffic) AS traffic
    FROM geo_holdout_panel_exact
    WHERE period = 'pre-test'
    GROUP BY fiscal_year, channel, dma_region, holdout_signal
), arms AS (
    SELECT fiscal_year, channel, holdout_signal, COUNT(*) AS arm_markets,
           SUM(revenue) AS arm_revenue, SUM(orders) AS arm_orders
    FROM per_market
    GROUP BY fiscal_year, channel, holdout_signal
)
SELECT m.fiscal_year, m.channel, m.dma_region, m.holdout_signal,
       CAST(m.revenue AS DECIMAL(18,2)) AS pre_test_revenue,
       CAST(m.orders AS BIGINT) AS pre_test_orders,
       CAST(m.traffic AS BIGINT) AS pre_test_traffic,
       a.arm_markets,
       CASE WHEN a.arm_revenue <> 0 THEN CAST(m.revenue AS DOUBLE) / CAST(a.arm_revenue AS DOUBLE) END
           AS revenue_share,
       CASE WHEN a.arm_orders <> 0 THEN CAST(m.orders AS DOUBLE) / CAST(a.arm_orders AS DOUBLE) END
           AS orders_share
FROM per_market m
JOIN arms a USING (fiscal_year, channel, holdout_signal)
