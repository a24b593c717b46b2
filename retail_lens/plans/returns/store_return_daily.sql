-- uses: store_returns
SELECT refund_location_id, refund_date,
       MAX(refund_location_name) AS refund_location_name,
       COUNT(*) AS returned_lines,
       COUNT(DISTINCT customer_id) AS customers,
       COUNT(DISTINCT order_id) AS refunded_orders,
       SUM(subtotal_refunded_usd) AS refunded_usd
FROM store_returns
GROUP BY refund_location_id, refund_date
