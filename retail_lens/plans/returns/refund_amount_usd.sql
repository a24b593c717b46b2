SELECT rl.order_id, rl.refund_line_item_id, rl.refund_id, rl.location_id, rl.agg_subtotal, f.rate,
       COALESCE(rl.agg_subtotal, 0) * COALESCE(f.rate, 1) AS amount_usd
FROM refund_lines rl
LEFT JOIN (SELECT order_id, line_items_id, MAX(rate) AS rate
           FROM line_facts GROUP BY order_id, line_items_id) f
  ON f.order_id = rl.order_id AND f.line_items_id = rl.refund_line_item_id
WHERE rl.latest_refund_line_item_id = 1
