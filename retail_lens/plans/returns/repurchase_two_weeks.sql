-- uses: return_events_by_visit, repurchase_summary_by_store
WITH j AS (
    SELECT v.customer_id AS returner, s.customer_id AS buyer,
           s.total_revenue, s.total_repurchase_orders
    FROM return_events_by_visit v
    LEFT JOIN repurchase_summary_by_store s
      ON s.customer_id = v.customer_id AND s.refund_location_id = v.refund_location_id
), a AS (
    SELECT COUNT(DISTINCT returner) AS r, COUNT(DISTINCT buyer) AS b,
           SUM(COALESCE(total_revenue, 0)) AS rev,
           SUM(COALESCE(total_repurchase_orders, 0)) AS s
    FROM j
)
SELECT r AS total_return_customers,
       b AS return_then_buy_customers,
       CAST(rev AS DECIMAL(18,2)) AS total_revenue,
       CAST(CASE WHEN s IS NULL THEN NULL
                 WHEN s = 0 THEN 0
                 ELSE SIGN(rev) * ((2 * ABS(CAST(rev * 100 AS HUGEINT)) + s) // (2 * s)) / 100
            END AS DECIMAL(18,2)) AS aov,
       CAST(CASE WHEN r = 0 THEN NULL
                 ELSE ((2 * 10000 * b + r) // (2 * r)) / 100
            END AS DECIMAL(18,2)) AS pct_returners_who_bought_within_2weeks
FROM a
