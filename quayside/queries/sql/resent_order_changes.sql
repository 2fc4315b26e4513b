-- uses: storable_items
WITH pairs AS (
    SELECT t.id, purchase_order_number, t, o
    FROM purchase_orders t JOIN storable_orders o USING (partner_id, purchase_order_number)
    QUALIFY row_number() OVER (PARTITION BY purchase_order_number ORDER BY t.date_added DESC, t.id DESC) = 1
), fields AS (
    SELECT id,
        unnest(['customer_first_name', 'customer_last_name', 'address', 'city', 'state_id', 'zip', 'country_id',
            'phone']) AS name,
        unnest([t.customer_first_name, t.customer_last_name, t.address, t.city, t.state_id::VARCHAR, t.zip,
            t.country_id::VARCHAR, t.phone]) AS old_value,
        unnest([o.customer_first_name, o.customer_last_name, o.address, o.city, o.state_id::VARCHAR, o.zip,
            o.country_id::VARCHAR, o.phone]) AS new_value
    FROM pairs
), old_items AS (
    SELECT id, sku, sum(quantity) AS was FROM pairs JOIN purchase_order_items ON id = purchase_order_id GROUP BY ALL
), new_items AS (
    SELECT id, sku, quantity FROM pairs JOIN storable_items USING (purchase_order_number)
), differences AS (
    SELECT id, 'field' AS change, name, old_value, new_value
    FROM fields WHERE trim(coalesce(old_value, ''), ' ') <> trim(coalesce(new_value, ''), ' ')
    UNION ALL
    SELECT id, CASE WHEN was IS NULL THEN 'item_added' WHEN quantity IS NULL THEN 'item_removed' ELSE 'quantity' END,
        sku, was::VARCHAR, quantity::VARCHAR
    FROM old_items FULL JOIN new_items USING (id, sku) WHERE was IS DISTINCT FROM quantity
)
SELECT id AS stored_id, coalesce(change, 'none') AS change, coalesce(name, '') AS name, purchase_order_number,
    old_value, new_value
FROM pairs LEFT JOIN differences USING (id)
