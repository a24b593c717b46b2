-- uses: stylist_assignment, l12m_client_metrics, top_product_l12m, latest_billing_address
SELECT s.customer_id, s.stylist_tags, s.stylist_tagged_date,
       a.first_name, a.last_name, a.birthday, a.email,
       o.order_id, o.platform_adj, la.line_items_id,
       la.order_processed_date_pst AS order_date,
       CAST((dayofyear(la.order_processed_date_pst) - 1) // 7 + 1 AS INTEGER) AS fiscal_week,
       CAST(month(la.order_processed_date_pst) AS INTEGER) AS fiscal_month,
       CAST(quarter(la.order_processed_date_pst) AS INTEGER) AS fiscal_quarter,
       CAST(year(la.order_processed_date_pst) AS INTEGER) AS fiscal_year,
       lf.gross_sales_usd, lf.net_sales_usd, lf.order_quantity,
       lf.subtotal_ordered_usd, lf.subtotal_refunded_usd,
       b.billing_city, b.billing_country, b.billing_zip,
       m.l12m_gross_sales, m.l12m_net_sales, m.l12m_num_orders, m.spend_level,
       t.product_title AS most_purchased_product_title, t.total_units AS most_purchased_units
FROM stylist_assignment s
JOIN order_headers o ON o.customer_id = s.customer_id AND o.cancelled_at IS NULL
JOIN line_attrs la ON la.order_id = o.order_id
JOIN line_facts lf ON lf.order_id = la.order_id AND lf.line_items_id = la.line_items_id
LEFT JOIN customer_accounts a ON a.customer_id = s.customer_id
LEFT JOIN latest_billing_address b ON b.customer_id = s.customer_id
LEFT JOIN l12m_client_metrics m ON m.customer_id = s.customer_id
LEFT JOIN top_product_l12m t ON t.customer_id = s.customer_id
WHERE la.digital_vs_retail IN ('digital', 'retail')
  AND la.gift_card IS FALSE AND la.is_item_gwp_adj IS FALSE AND la.is_lion_discount_applied IS FALSE
  AND la.order_processed_date_pst <= DATE '2025-07-28'
