-- uses: accepted_lines
SELECT purchase_order_number, partner_id, clean_date AS purchase_order_date, clean_first_name AS customer_first_name,
    clean_last_name AS customer_last_name, clean_address AS address, clean_city AS city, clean_country AS country,
    clean_state AS state, clean_zip AS zip, clean_phone AS phone, line_id AS first_line_id
FROM accepted_lines
QUALIFY row_number() OVER (PARTITION BY purchase_order_number ORDER BY place) = 1
