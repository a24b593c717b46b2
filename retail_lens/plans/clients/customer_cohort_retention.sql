-- uses: eligible_lines, customer_first_purchase
WITH bought AS (
    SELECT date_trunc('month', f.min_purchase_date)::DATE AS cohort_month,
           datediff('month', f.min_purchase_date, e.order_processed_date_pst)::INTEGER AS months_since,
           customer_id, order_id, lf.net_sales_usd
    FROM eligible_lines e
    JOIN customer_first_purchase f USING (customer_id)
    LEFT JOIN line_facts lf USING (order_id, line_items_id)
),
cohorts AS (
    SELECT date_trunc('month', min_purchase_date)::DATE AS cohort_month, count(*) AS cohort_customers
    FROM customer_first_purchase GROUP BY 1
)
SELECT cohort_month, months_since, cohort_customers, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT order_id) AS orders, coalesce(sum(net_sales_usd), 0) AS net_sales,
       count(DISTINCT customer_id) / cohort_customers AS retention_rate
FROM bought JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_customers
