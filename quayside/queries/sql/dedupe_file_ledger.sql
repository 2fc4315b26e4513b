SELECT file_name, id, partner_id, loaded_at, count(*) OVER (PARTITION BY file_name) - 1 AS n_removed,
    (SELECT count(*) FROM file_items WHERE purchase_order_file_id = id) AS n_file_items
FROM file_ledger
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY loaded_at, id) = 1
