-- uses: trailing_lines_l12m
WITH units AS (
    SELECT customer_id, product_title, CAST(SUM(COALESCE(order_quantity, 0)) AS BIGINT) AS total_units
    FROM trailing_lines_l12m
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, product_title
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY total_units DESC, product_title ASC NULLS LAST) AS rn
    FROM units
)
SELECT customer_id, product_title, total_units FROM ranked WHERE rn = 1
