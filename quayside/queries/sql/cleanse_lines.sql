-- uses: cleaned_cells
SELECT line_id, clean_date AS purchase_order_date, clean_first_name AS customer_first_name,
    clean_last_name AS customer_last_name, clean_address AS address, clean_city AS city, clean_zip AS zip,
    clean_phone AS phone, clean_sku AS sku, clean_quantity AS quantity
FROM cleaned_cells
