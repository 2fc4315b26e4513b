-- uses: route_shipping, resolve_geography_multiword
SELECT DISTINCT purchase_order_number, h.partner_id, h.state AS shipped_state, m.state AS actual_state,
    CASE WHEN account_id IS NULL THEN 'unable' ELSE 'international' END AS proper_route
FROM order_headers h JOIN route_shipping USING (purchase_order_number)
JOIN resolve_geography_multiword m ON line_id = first_line_id
LEFT JOIN international_accounts a ON a.partner_id = h.partner_id
WHERE route = 'ship' AND m.state IN (SELECT code FROM states WHERE is_excluded)
