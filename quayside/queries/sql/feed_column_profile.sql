SELECT partner_id, column_name, count(*) AS n_rows, count(*) FILTER (coalesce(cell, '') = '') AS n_missing,
    count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS n_padded,
    count(*) FILTER (regexp_matches(cell, '[^\x00-\x7f]')) AS n_non_ascii,
    count(DISTINCT nullif(cell, '')) AS n_distinct, coalesce(max(length(cell)), 0)::INT AS max_length
FROM order_lines UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    purchase_order_number, purchase_order_date, customer_first_name, customer_last_name, address_1, address_2, city,
    country, state, zip, phone, sku, quantity))
GROUP BY 1, 2
