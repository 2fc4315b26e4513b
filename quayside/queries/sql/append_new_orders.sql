-- uses: storable_orders, stored_totals
SELECT purchase_order_number, false AS is_new, count(*) AS n_orders, sum(n_items)::BIGINT AS n_items,
    sum(total_quantity)::BIGINT AS total_quantity
FROM stored_totals GROUP BY 1
UNION ALL
SELECT purchase_order_number, true, 1, n_items, total_quantity
FROM storable_orders ANTI JOIN purchase_orders USING (purchase_order_number)
