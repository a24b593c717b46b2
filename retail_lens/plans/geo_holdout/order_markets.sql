SELECT o.order_id, o.destination_zip, lpad(o.destination_zip, 5, '0') AS zip_key, z.dma_description
FROM order_headers o
JOIN zip_markets z ON lpad(trim(z.zip_code), 5, '0') = lpad(o.destination_zip, 5, '0')
WHERE o.destination_zip IS NOT NULL AND z.dma_description IS NOT NULL
