-- uses: return_events_by_order, same_day_repurchase_revenue, window_repurchase_lines
WITH base AS (
    SELECT refund_location_id, year(refund_date) AS fiscal_year,
           CAST((dayofyear(refund_date) - 1) // 7 + 1 AS INTEGER) AS fiscal_week,
           COUNT(DISTINCT customer_id) AS return_customers
    FROM return_events_by_order
    WHERE refund_date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY 1, 2, 3
), same_day AS (
    SELECT refund_location_id, year(refund_date) AS fiscal_year,
           CAST((dayofyear(refund_date) - 1) // 7 + 1 AS INTEGER) AS fiscal_week,
           COUNT(DISTINCT customer_id) AS buyers, COUNT(DISTINCT order_id) AS orders, SUM(revenue) AS revenue
    FROM same_day_repurchase_revenue
    GROUP BY 1, 2, 3
), window_orders AS (
    SELECT w.customer_id, w.refund_location_id, w.refund_date, w.order_id,
           SUM(COALESCE(f.gross_sales_usd - f.total_discounts_usd - f.line_item_duties_usd, 0)) AS revenue
    FROM window_repurchase_lines w
    JOIN line_facts f ON f.order_id = w.order_id AND f.line_items_id = w.line_items_id
    WHERE f.is_item_gwp_adj IS FALSE AND f.is_lion_discount_applied IS FALSE
    GROUP BY 1, 2, 3, 4
), window_weeks AS (
    SELECT refund_location_id, year(refund_date) AS fiscal_year,
           CAST((dayofyear(refund_date) - 1) // 7 + 1 AS INTEGER) AS fiscal_week,
           COUNT(DISTINCT customer_id) AS buyers, COUNT(DISTINCT order_id) AS orders, SUM(revenue) AS revenue
    FROM window_orders
    GROUP BY 1, 2, 3
)
SELECT b.refund_location_id, b.fiscal_year, b.fiscal_week, b.return_customers,
       COALESCE(s.buyers, 0) AS same_day_buyers, COALESCE(s.orders, 0) AS same_day_orders,
       CAST(COALESCE(s.revenue, 0) AS DECIMAL(18,2)) AS same_day_revenue,
       COALESCE(w.buyers, 0) AS window_buyers, COALESCE(w.orders, 0) AS window_orders,
       CAST(COALESCE(w.revenue, 0) AS DECIMAL(18,2)) AS window_revenue,
       CAST(COALESCE(s.buyers, 0) AS DOUBLE) / b.return_customers AS same_day_rate,
       CAST(COALESCE(w.buyers, 0) AS DOUBLE) / b.return_customers AS window_rate
FROM base b
LEFT JOIN same_day s USING (refund_location_id, fiscal_year, fiscal_week)
LEFT JOIN window_weeks w USING (refund_location_id, fiscal_year, fiscal_week)
