SELECT o.customer_id, o.order_id, la.line_items_id, la.product_title,
       lf.order_quantity, lf.gross_sales_usd, lf.net_sales_usd
FROM order_headers o
JOIN line_facts lf ON lf.order_id = o.order_id
JOIN line_attrs la ON la.order_id = lf.order_id AND la.line_items_id = lf.line_items_id
WHERE o.cancelled_at IS NULL
  AND lf.is_item_gwp_adj IS FALSE AND lf.is_lion_discount_applied IS FALSE
  AND la.gift_card IS FALSE
  AND la.digital_vs_retail IN ('digital', 'retail')
  AND la.order_processed_date_pst BETWEEN DATE '2024-07-28' AND DATE '2025-07-28'
