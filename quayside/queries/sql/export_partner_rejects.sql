-- uses: screened_lines
SELECT DISTINCT line_id, partner_id, file_name, row_no, reason,
    nullif(purchase_order_number, '') AS purchase_order_number, nullif(purchase_order_date, '') AS purchase_order_date,
    nullif(customer_first_name, '') AS customer_first_name, nullif(customer_last_name, '') AS customer_last_name,
    nullif(address_1, '') AS address_1, nullif(address_2, '') AS address_2, nullif(city, '') AS city,
    nullif(country, '') AS country, nullif(state, '') AS state, nullif(zip, '') AS zip, nullif(phone, '') AS phone,
    nullif(sku, '') AS sku, nullif(quantity, '') AS quantity
FROM screened_lines WHERE reason IS NOT NULL
