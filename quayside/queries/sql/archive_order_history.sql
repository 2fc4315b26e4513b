SELECT id, strftime(date_added, '%Y-%m') AS month, partner_id, purchase_order_number, count(sku) AS n_items,
    coalesce(string_agg(sku || ':' || quantity, ',' ORDER BY sku, quantity), '') AS items
FROM purchase_orders LEFT JOIN purchase_order_items ON purchase_order_id = id GROUP BY 1, 2, 3, 4
