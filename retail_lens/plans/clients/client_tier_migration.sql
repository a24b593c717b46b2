-- uses: tagged_customers, stylist_assignment
-- Reported months 2024-07 to 2025-06 (the cut-off is 2025-07-28); spend from 2023-07-01 on.
WITH lines AS (
    SELECT o.customer_id, la.order_processed_date_pst AS day, lf.net_sales_usd AS net
    FROM order_headers o
    JOIN line_attrs la ON la.order_id = o.order_id
    JOIN line_facts lf ON lf.order_id = la.order_id AND lf.line_items_id = la.line_items_id
    WHERE o.cancelled_at IS NULL
      AND o.customer_id IN (SELECT customer_id FROM tagged_customers)
      AND la.gift_card IS FALSE AND la.digital_vs_retail IN ('digital', 'retail')
      AND lf.is_item_gwp_adj IS FALSE AND lf.is_lion_discount_applied IS FALSE
      AND la.order_processed_date_pst BETWEEN DATE '2023-07-01' AND DATE '2025-06-30'
), monthly AS (
    SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month, SUM(COALESCE(net, 0)) AS net
    FROM lines GROUP BY 1, 2
), months AS (
    SELECT CAST(m AS DATE) AS month
    FROM generate_series(TIMESTAMP '2024-06-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) AS t(m)
), rolling AS (
    SELECT mo.customer_id, m.month, SUM(mo.net) AS l12m
    FROM months m
    JOIN monthly mo ON mo.month > m.month - INTERVAL 12 MONTH AND mo.month <= m.month
    GROUP BY 1, 2
), tiers AS (
    SELECT customer_id, month, l12m,
           CASE WHEN l12m >= 10000 THEN 'Tier 3' WHEN l12m >= 7000 THEN 'Tier 2'
                WHEN l12m >= 5000 THEN 'Tier 1' END AS tier
    FROM rolling
), paired AS (
    SELECT COALESCE(c.customer_id, p.customer_id) AS customer_id,
           COALESCE(c.month, CAST(p.month + INTERVAL 1 MONTH AS DATE)) AS month,
           c.l12m, c.tier AS spend_level, p.tier AS previous_spend_level
    FROM (SELECT * FROM tiers WHERE month >= DATE '2024-07-01') c
    FULL JOIN (SELECT * FROM tiers WHERE month <= DATE '2025-05-01') p
      ON p.customer_id = c.customer_id AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = c.month
)
SELECT p.customer_id, a.stylist_tags, last_day(p.month) AS month_end,
       CAST(COALESCE(p.l12m, 0) AS DECIMAL(18,2)) AS l12m_net_sales,
       p.spend_level, p.previous_spend_level,
       CASE WHEN COALESCE(p.spend_level, '') > COALESCE(p.previous_spend_level, '') THEN 'up'
            WHEN COALESCE(p.spend_level, '') < COALESCE(p.previous_spend_level, '') THEN 'down'
            ELSE 'same' END AS movement
FROM paired p
JOIN stylist_assignment a ON a.customer_id = p.customer_id
WHERE p.spend_level IS NOT NULL OR p.previous_spend_level IS NOT NULL
