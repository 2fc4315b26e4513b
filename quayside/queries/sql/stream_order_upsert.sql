-- uses: route_shipping
SELECT purchase_order_number, first_line_id, address, r.partner_id, route, n_items, total_quantity
FROM route_shipping r JOIN order_headers USING (purchase_order_number)
