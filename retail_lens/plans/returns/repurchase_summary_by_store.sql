-- uses: window_repurchase_revenue
SELECT customer_id, refund_location_id,
       COUNT(DISTINCT order_id) AS total_repurchase_orders,
       CAST(SUM(revenue) AS DECIMAL(18,2)) AS total_revenue
FROM window_repurchase_revenue
GROUP BY customer_id, refund_location_id
