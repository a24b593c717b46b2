-- uses: price_test_daily
WITH expanded AS (
    SELECT p.*, g.test_group, p."group" = 'United States' AS is_control
    FROM price_test_daily p
    JOIN (VALUES ('EU'), ('South Korea')) AS g(test_group)
      ON p."group" = 'United States' OR p."group" = g.test_group
), agg AS (
    SELECT test_group,
           SUM(CASE WHEN NOT is_control AND period = 'pre-test' THEN total_orders END) AS t_pre_orders,
           SUM(CASE WHEN NOT is_control AND period = 'pre-test' THEN total_sessions END) AS t_pre_sessions,
           SUM(CASE WHEN NOT is_control AND period = 'pre-test' THEN total_revenue END) AS t_pre_revenue,
           COUNT(DISTINCT CASE WHEN NOT is_control AND period = 'pre-test' THEN order_date END) AS t_pre_days,
           SUM(CASE WHEN NOT is_control AND period = 'test' THEN total_orders END) AS t_test_orders,
           SUM(CASE WHEN NOT is_control AND period = 'test' THEN total_sessions END) AS t_test_sessions,
           SUM(CASE WHEN NOT is_control AND period = 'test' THEN total_revenue END) AS t_test_revenue,
           COUNT(DISTINCT CASE WHEN NOT is_control AND period = 'test' THEN order_date END) AS t_test_days,
           SUM(CASE WHEN is_control AND period = 'pre-test' THEN total_orders END) AS c_pre_orders,
           SUM(CASE WHEN is_control AND period = 'pre-test' THEN total_sessions END) AS c_pre_sessions,
           SUM(CASE WHEN is_control AND period = 'pre-test' THEN total_revenue END) AS c_pre_revenue,
           COUNT(DISTINCT CASE WHEN is_control AND period = 'pre-test' THEN order_date END) AS c_pre_days,
           SUM(CASE WHEN is_control AND period = 'test' THEN total_orders END) AS c_test_orders,
           SUM(CASE WHEN is_control AND period = 'test' THEN total_sessions END) AS c_test_sessions,
           SUM(CASE WHEN is_control AND period = 'test' THEN total_revenue END) AS c_test_revenue,
           COUNT(DISTINCT CASE WHEN is_control AND period = 'test' THEN order_date END) AS c_test_days
    FROM expanded
    GROUP BY test_group
), ratios AS (
    SELECT test_group, t_pre_days, t_test_days,
           CAST(t_pre_orders AS DOUBLE) / NULLIF(t_pre_sessions, 0) AS t_pre_ops,
           CAST(t_test_orders AS DOUBLE) / NULLIF(t_test_sessions, 0) AS t_test_ops,
           CAST(c_pre_orders AS DOUBLE) / NULLIF(c_pre_sessions, 0) AS c_pre_ops,
           CAST(c_test_orders AS DOUBLE) / NULLIF(c_test_sessions, 0) AS c_test_ops,
           CAST(t_pre_revenue AS DOUBLE) / NULLIF(t_pre_days, 0) AS t_pre_rpd,
           CAST(t_test_revenue AS DOUBLE) / NULLIF(t_test_days, 0) AS t_test_rpd,
           CAST(c_pre_revenue AS DOUBLE) / NULLIF(c_pre_days, 0) AS c_pre_rpd,
           CAST(c_test_revenue AS DOUBLE) / NULLIF(c_test_days, 0) AS c_test_rpd
    FROM agg
)
SELECT test_group, 'United States' AS control_group, t_pre_days AS pre_days, t_test_days AS test_days,
       t_pre_ops AS test_pre_orders_per_session, t_test_ops AS test_orders_per_session,
       c_pre_ops AS control_pre_orders_per_session, c_test_ops AS control_orders_per_session,
       (t_test_ops / NULLIF(t_pre_ops, 0)) / NULLIF(c_test_ops / NULLIF(c_pre_ops, 0), 0) - 1
           AS orders_per_session_lift,
       t_pre_rpd AS test_pre_revenue_per_day, t_test_rpd AS test_revenue_per_day,
       c_pre_rpd AS control_pre_revenue_per_day, c_test_rpd AS control_revenue_per_day,
       (t_test_rpd / NULLIF(t_pre_rpd, 0)) / NULLIF(c_test_rpd / NULLIF(c_pre_rpd, 0), 0) - 1
           AS revenue_per_day_lift
FROM ratios
