-- uses: tagged_customers, first_tagged_dates
SELECT t.customer_id,
       CASE WHEN contains(lower(t.tags), '#northstyle') THEN '#northstyle'
            WHEN contains(lower(t.tags), '#southstyle') THEN '#southstyle'
            WHEN contains(lower(t.tags), '#eaststyle') THEN '#eaststyle'
            WHEN contains(lower(t.tags), '#weststyle') THEN '#weststyle'
            WHEN contains(lower(t.tags), '#formerstyle') THEN '#formerstyle' END AS stylist_tags,
       CASE WHEN f.customer_id IS NOT NULL
            THEN CAST(CAST(timezone('America/Los_Angeles', timezone('UTC', f.stylist_tagged_date)) AS DATE) AS TIMESTAMP)
            ELSE t.updated_at END AS stylist_tagged_date
FROM tagged_customers t
LEFT JOIN first_tagged_dates f ON f.customer_id = t.customer_id
