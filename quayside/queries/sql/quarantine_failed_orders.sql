-- uses: route_shipping
SELECT purchase_order_number, r.partner_id, CASE
    WHEN length(address) > 255 THEN 'Address is too long'
    ELSE 'Quantity is out of range'
END AS reason, n_items
FROM route_shipping r JOIN order_headers USING (purchase_order_number)
WHERE route <> 'unable' AND (length(address) > 255 OR purchase_order_number IN (
    SELECT purchase_order_number FROM order_items WHERE quantity NOT BETWEEN -2147483648 AND 2147483647))
