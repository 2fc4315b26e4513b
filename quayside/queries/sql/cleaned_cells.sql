-- Each row of order_lines with its cleaned cells next to the raw ones.
SELECT *,
    coalesce(nullif(purchase_order_date, ''), '2024-02-01 00:00:00') AS clean_date,
    array_to_string(list_transform(regexp_extract_all(coalesce(customer_first_name, ''), '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.'),
        lambda run: upper(run[1]) || lower(run[2:])), '') AS clean_first_name,
    array_to_string(list_transform(regexp_extract_all(coalesce(customer_last_name, ''), '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.'),
        lambda run: upper(run[1]) || lower(run[2:])), '') AS clean_last_name,
    coalesce(address_1, '') || CASE WHEN address_2 <> '' THEN ' ' || address_2 ELSE '' END AS clean_address,
    regexp_replace(coalesce(city, ''), '[^A-Za-z ]', '', 'g') AS city_kept,
    CASE WHEN city_kept <> upper(city_kept) THEN city_kept
         ELSE array_to_string(list_transform(string_split(city_kept, ' '), lambda w: w[1] || lower(w[2:])), ' ')
    END AS clean_city,
    CASE WHEN length(zip) >= 5 THEN zip[1:5]
         WHEN zip[1] IN ('+', '-') THEN zip[1] || lpad(zip[2:], 4, '0')
         ELSE lpad(coalesce(zip, ''), 5, '0')
    END AS clean_zip,
    regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS phone_digits,
    CASE WHEN phone_digits = '' THEN coalesce(phone, '')
         ELSE regexp_extract(phone_digits, '^0*(.+)', 1)
    END AS clean_phone,
    replace(coalesce(sku, ''), ' ', '') AS clean_sku,
    try_cast(regexp_extract(quantity, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS clean_quantity
FROM order_lines
