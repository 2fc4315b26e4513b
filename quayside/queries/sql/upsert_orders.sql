-- uses: storable_orders, stored_totals
WITH targets AS (
    SELECT id, date_added, partner_id, purchase_order_number
    FROM purchase_orders SEMI JOIN storable_orders USING (partner_id, purchase_order_number)
    QUALIFY row_number() OVER (PARTITION BY partner_id, purchase_order_number ORDER BY date_added DESC, id DESC) = 1
)
SELECT purchase_order_number, id AS stored_id, CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    partner_id, coalesce(t.date_added, o.date_added) AS date_added, address, zip, state_id, n_items, total_quantity
FROM storable_orders o LEFT JOIN targets t USING (partner_id, purchase_order_number)
UNION ALL
SELECT purchase_order_number, id, 'kept', partner_id, date_added, address, zip, state_id, n_items, total_quantity
FROM stored_totals ANTI JOIN targets USING (id)
