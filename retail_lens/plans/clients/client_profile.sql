-- uses: stylist_assignment, l12m_client_metrics, top_product_l12m, latest_billing_address
SELECT s.customer_id, s.stylist_tags, s.stylist_tagged_date,
       a.first_name, a.last_name, a.email, a.birthday,
       m.l12m_gross_sales, m.l12m_net_sales, m.l12m_num_orders, m.spend_level,
       t.product_title AS most_purchased_product_title, t.total_units AS most_purchased_units,
       b.billing_city, b.billing_country, b.billing_zip
FROM stylist_assignment s
LEFT JOIN customer_accounts a ON a.customer_id = s.customer_id
LEFT JOIN l12m_client_metrics m ON m.customer_id = s.customer_id
LEFT JOIN top_product_l12m t ON t.customer_id = s.customer_id
LEFT JOIN latest_billing_address b ON b.customer_id = s.customer_id
