WITH received AS (
    SELECT purchase_order_number, loaded_at AS seen, id, partner_id
    FROM file_items JOIN file_ledger ON id = purchase_order_file_id
), one_sided AS (
    SELECT *, 'not_stored' AS status FROM received ANTI JOIN purchase_orders USING (purchase_order_number)
    UNION ALL
    SELECT purchase_order_number, date_added, id, partner_id, 'not_in_ledger'
    FROM purchase_orders ANTI JOIN received USING (purchase_order_number)
)
SELECT purchase_order_number, status, count(*) AS n_rows, min(seen) AS first_seen,
    first(partner_id ORDER BY seen, id) AS partner_id
FROM one_sided GROUP BY 1, 2
