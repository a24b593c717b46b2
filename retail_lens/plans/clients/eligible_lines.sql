SELECT la.order_id, la.line_items_id, o.customer_id, la.order_date, la.order_processed_date_pst,
       la.digital_vs_retail, la.product_title
FROM line_attrs la
JOIN order_headers o ON o.order_id = la.order_id
WHERE o.cancelled_at IS NULL
  AND la.gift_card IS FALSE AND la.is_item_gwp_adj IS FALSE AND la.is_lion_discount_applied IS FALSE
