-- uses: accepted_lines
SELECT purchase_order_number, clean_sku AS sku, arg_max(clean_quantity, place) AS quantity
FROM accepted_lines GROUP BY 1, 2
