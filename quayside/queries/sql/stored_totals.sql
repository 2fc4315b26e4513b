SELECT o.*, count(sku) AS n_items, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM purchase_orders o LEFT JOIN purchase_order_items ON purchase_order_id = id GROUP BY ALL
