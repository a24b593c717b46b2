-- uses: eligible_lines, refund_amount_usd
WITH refunded AS (
    SELECT order_id, refund_line_item_id AS line_items_id,
           bool_or(location_id IN (SELECT location_id FROM locations GROUP BY location_id
                                   HAVING max(name) <> 'Distribution Center')) AS in_store
    FROM refund_amount_usd
    WHERE amount_usd > 0
    GROUP BY ALL
)
SELECT lower(trim(product_title, ' ')) AS product,
       count(*) AS lines_sold,
       count(*) FILTER (r.order_id IS NOT NULL) AS returned_lines,
       count(*) FILTER (r.in_store) AS store_returned_lines,
       coalesce(sum(f.subtotal_refunded_usd) FILTER (r.order_id IS NOT NULL), 0) AS refunded_usd,
       count(*) FILTER (r.order_id IS NOT NULL) / count(*) AS return_rate
FROM eligible_lines e
LEFT JOIN refunded r USING (order_id, line_items_id)
LEFT JOIN line_facts f USING (order_id, line_items_id)
WHERE digital_vs_retail = 'digital'
GROUP BY 1
