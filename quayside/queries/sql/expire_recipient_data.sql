SELECT id, purchase_order_number, partner_id, date_added, date_added < TIMESTAMP '2023-08-01' AS is_expired,
    if(is_expired, NULL, customer_first_name) AS customer_first_name,
    if(is_expired, NULL, customer_last_name) AS customer_last_name,
    if(is_expired, NULL, address) AS address,
    if(is_expired, NULL, phone) AS phone,
    city, zip, (SELECT count(*) FROM purchase_order_items WHERE purchase_order_id = id) AS n_items
FROM purchase_orders
