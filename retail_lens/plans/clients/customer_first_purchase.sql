-- uses: eligible_lines
SELECT customer_id, MIN(order_processed_date_pst) AS min_purchase_date
FROM eligible_lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
