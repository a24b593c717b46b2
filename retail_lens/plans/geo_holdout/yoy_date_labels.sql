SELECT DISTINCT order_date, fiscal_year,
       CAST(dayofweek(order_date) AS INTEGER) AS day_of_week,
       CASE WHEN fiscal_year = 2025 THEN 'current' ELSE 'yoy' END AS yoy_flag,
       strftime(CASE WHEN fiscal_year = 2025 THEN order_date ELSE order_date + 364 END, '%Y-%m-%d') AS date_label
FROM omni_lines
