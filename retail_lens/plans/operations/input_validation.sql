-- Inputs that keep their declared schemas: no missing columns.
SELECT 'order_headers' AS table_name, COUNT(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns,
       COUNT(*) FILTER (WHERE created_at IS NULL OR order_id IS NULL OR updated_at IS NULL) AS null_key_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_headers)) AS repeated_rows
FROM order_headers
UNION ALL
SELECT 'line_attrs' AS table_name, COUNT(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns,
       COUNT(*) FILTER (WHERE digital_vs_retail IS NULL OR line_items_id IS NULL OR order_id IS NULL OR order_processed_date_pst IS NULL) AS null_key_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM line_attrs)) AS repeated_rows
FROM line_attrs
UNION ALL
SELECT 'line_facts' AS table_name, COUNT(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns,
       COUNT(*) FILTER (WHERE gross_sales_usd IS NULL OR line_items_id IS NULL OR net_sales_usd IS NULL OR order_id IS NULL OR subtotal_ordered_usd IS NULL OR subtotal_refunded_usd IS NULL OR total_discounts_usd IS NULL) AS null_key_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM line_facts)) AS repeated_rows
FROM line_facts
UNION ALL
SELECT 'refund_lines' AS table_name, COUNT(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns,
       COUNT(*) FILTER (WHERE latest_refund_line_item_id IS NULL OR order_id IS NULL OR refund_id IS NULL OR refund_line_item_id IS NULL OR refunded_at IS NULL) AS null_key_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM refund_lines)) AS repeated_rows
FROM refund_lines
UNION ALL
SELECT 'omni_lines' AS table_name, COUNT(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns,
       COUNT(*) FILTER (WHERE digital_vs_retail IS NULL OR fiscal_week IS NULL OR fiscal_year IS NULL OR gross_sales_usd IS NULL OR line_items_id IS NULL OR loaded_at IS NULL OR location_id IS NULL OR order_date IS NULL OR order_id IS NULL OR total_discounts_usd IS NULL) AS null_key_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM omni_lines)) AS repeated_rows
FROM omni_lines
UNION ALL
SELECT 'locations' AS table_name, COUNT(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns,
       COUNT(*) FILTER (WHERE city IS NULL OR country IS NULL OR location_id IS NULL OR location_type IS NULL OR name IS NULL OR opened_on IS NULL OR updated_at IS NULL OR zip IS NULL) AS null_key_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM locations)) AS repeated_rows
FROM locations
UNION ALL
SELECT 'store_daily' AS table_name, COUNT(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns,
       COUNT(*) FILTER (WHERE day IS NULL OR fiscal_week IS NULL OR fiscal_year IS NULL OR location_id IS NULL OR net_sales IS NULL) AS null_key_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store_daily)) AS repeated_rows
FROM store_daily
UNION ALL
SELECT 'zip_markets' AS table_name, COUNT(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns,
       COUNT(*) FILTER (WHERE zip_code IS NULL) AS null_key_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM zip_markets)) AS repeated_rows
FROM zip_markets
UNION ALL
SELECT 'web_sessions' AS table_name, COUNT(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns,
       COUNT(*) FILTER (WHERE country IS NULL OR device IS NULL OR session_date IS NULL OR utm_source IS NULL) AS null_key_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM web_sessions)) AS repeated_rows
FROM web_sessions
UNION ALL
SELECT 'orders_daily' AS table_name, COUNT(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns,
       COUNT(*) FILTER (WHERE attributed_country_code IS NULL OR order_date IS NULL OR orders IS NULL OR product_qty IS NULL OR revenue IS NULL) AS null_key_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM orders_daily)) AS repeated_rows
FROM orders_daily
UNION ALL
SELECT 'customer_accounts' AS table_name, COUNT(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns,
       COUNT(*) FILTER (WHERE created_at IS NULL OR customer_id IS NULL OR first_name IS NULL OR updated_at IS NULL) AS null_key_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customer_accounts)) AS repeated_rows
FROM customer_accounts
UNION ALL
SELECT 'customer_tag_history' AS table_name, COUNT(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns,
       COUNT(*) FILTER (WHERE customer_id IS NULL OR updated_at IS NULL) AS null_key_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customer_tag_history)) AS repeated_rows
FROM customer_tag_history
