-- uses: accepted_lines
WITH items AS (
    SELECT partner_id, purchase_order_number, clean_sku, arg_max(clean_quantity, place) AS units, min(place) AS place
    FROM accepted_lines GROUP BY 1, 2, 3
), totals AS (
    SELECT min(place) AS place, count(*) AS n_items, try_cast(sum(units) AS BIGINT) AS total_quantity
    FROM items GROUP BY partner_id, purchase_order_number
)
SELECT partner_id, purchase_order_number, line_id AS first_line_id, clean_first_name AS customer_first_name,
    clean_address AS address, clean_zip AS zip, n_items, total_quantity
FROM accepted_lines JOIN totals USING (place)
