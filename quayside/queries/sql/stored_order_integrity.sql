SELECT id AS purchase_order_id, 'no_items' AS problem
FROM purchase_orders ANTI JOIN purchase_order_items i ON i.purchase_order_id = id
UNION SELECT o.id, 'unknown_partner' FROM purchase_orders o ANTI JOIN partners p ON p.id = partner_id
UNION SELECT o.id, 'no_country' FROM purchase_orders o ANTI JOIN countries c ON c.id = country_id
UNION SELECT o.id, 'no_state' FROM purchase_orders o ANTI JOIN states s ON s.id = state_id
UNION SELECT o.id, 'state_outside_country'
    FROM purchase_orders o JOIN states s ON s.id = state_id JOIN countries c ON c.id = o.country_id
    WHERE s.country_id <> c.id
UNION SELECT purchase_order_id, 'no_order' FROM purchase_order_items ANTI JOIN purchase_orders ON purchase_order_id = id
UNION SELECT purchase_order_id, 'repeated_sku' FROM purchase_order_items
    GROUP BY purchase_order_id, sku HAVING count(*) > 1
UNION SELECT purchase_order_id, 'empty_sku' FROM purchase_order_items WHERE sku = ''
UNION SELECT purchase_order_id, 'bad_quantity' FROM purchase_order_items WHERE quantity <= 0
