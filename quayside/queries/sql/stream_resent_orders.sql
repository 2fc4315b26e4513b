SELECT * FROM (
    SELECT partner_id, purchase_order_number, count(DISTINCT file_name) AS n_files, min(received_at) AS first_received,
        max(received_at) AS last_received,
        purchase_order_number IN (SELECT purchase_order_number FROM purchase_orders) AS is_stored
    FROM order_lines WHERE purchase_order_number <> '' GROUP BY 1, 2
) WHERE n_files > 1 OR is_stored
