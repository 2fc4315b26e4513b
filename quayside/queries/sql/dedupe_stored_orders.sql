WITH kept AS (
    SELECT id, partner_id, purchase_order_number,
        count(*) OVER (PARTITION BY partner_id, purchase_order_number) - 1 AS n_removed
    FROM purchase_orders
    QUALIFY row_number() OVER (PARTITION BY partner_id, purchase_order_number ORDER BY date_added, id) = 1
)
SELECT kept.*, count(sku) AS n_items, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM kept LEFT JOIN (SELECT DISTINCT * FROM purchase_order_items) ON purchase_order_id = id GROUP BY ALL
