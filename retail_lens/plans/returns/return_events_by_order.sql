-- uses: store_returns
SELECT DISTINCT customer_id, order_id AS refunded_order_id, refund_location_id, refund_date
FROM store_returns
