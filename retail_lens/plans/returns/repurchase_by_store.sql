-- uses: return_events_by_order, same_day_repurchase_revenue, repurchase_summary_by_store
SELECT b.refund_location_id,
       b.total_return_customers,
       COALESCE(s.buyers, 0) AS same_day_buyers,
       COALESCE(s.orders, 0) AS same_day_orders,
       CAST(COALESCE(s.revenue, 0) AS DECIMAL(18,2)) AS same_day_revenue,
       COALESCE(w.buyers, 0) AS window_buyers,
       CAST(COALESCE(w.orders, 0) AS BIGINT) AS window_orders,
       CAST(COALESCE(w.revenue, 0) AS DECIMAL(18,2)) AS window_revenue
FROM (SELECT refund_location_id, COUNT(DISTINCT customer_id) AS total_return_customers
      FROM return_events_by_order GROUP BY refund_location_id) b
LEFT JOIN (SELECT refund_location_id, COUNT(DISTINCT customer_id) AS buyers,
                  COUNT(DISTINCT order_id) AS orders, SUM(revenue) AS revenue
           FROM same_day_repurchase_revenue GROUP BY refund_location_id) s
  ON s.refund_location_id = b.refund_location_id
LEFT JOIN (SELECT refund_location_id, COUNT(DISTINCT customer_id) AS buyers,
                  SUM(total_repurchase_orders) AS orders, SUM(total_revenue) AS revenue
           FROM repurchase_summary_by_store GROUP BY refund_location_id) w
  ON w.refund_location_id = b.refund_location_id
