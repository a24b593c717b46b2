-- uses: holdout_rollup, control_rollup
SELECT COALESCE(h.fiscal_year, c.fiscal_year) AS fiscal_year,
       COALESCE(h.fiscal_week, c.fiscal_week) AS fiscal_week,
       COALESCE(h.day_of_week, c.day_of_week) AS day_of_week,
       COALESCE(h.day, c.day) AS day,
       COALESCE(h.date_label, c.date_label) AS date_label,
       COALESCE(h.period, c.period) AS period,
       COALESCE(h.channel, c.channel) AS channel,
       COALESCE(h.yoy_flag, c.yoy_flag) AS yoy_flag,
       h.revenue AS holdout_revenue, h.orders AS holdout_orders,
       c.revenue AS control_revenue, c.orders AS control_orders,
       CASE WHEN c.revenue = 0 THEN NULL ELSE h.revenue / c.revenue END AS revenue_ratio
FROM holdout_rollup h
FULL OUTER JOIN control_rollup c
  ON h.fiscal_year = c.fiscal_year AND h.fiscal_week = c.fiscal_week AND h.day_of_week = c.day_of_week
 AND h.day = c.day AND h.date_label = c.date_label AND h.period = c.period AND h.channel = c.channel
 AND h.yoy_flag = c.yoy_flag
