-- uses: quarantine_failed_orders
SELECT h.* REPLACE (r.partner_id AS partner_id), TIMESTAMP '2024-02-01' AS date_added, l.state_id, l.country_id,
    n_items, total_quantity
FROM order_headers h JOIN route_shipping r USING (purchase_order_number)
    JOIN accepted_lines l ON line_id = first_line_id
WHERE route <> 'unable' AND h.purchase_order_number NOT IN (SELECT purchase_order_number FROM quarantine_failed_orders)
