-- uses: accepted_lines
SELECT purchase_order_number, clean_sku AS sku, count(*) AS n_lines, count(DISTINCT (partner_id, file_name)) AS n_files,
    arg_max(clean_quantity, place) AS kept_quantity, try_cast(sum(clean_quantity) AS BIGINT) AS summed_quantity,
    summed_quantity - kept_quantity AS lost_quantity
FROM accepted_lines GROUP BY 1, 2 HAVING count(*) > 1
