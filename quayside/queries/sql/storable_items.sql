-- uses: storable_orders
-- What appending the staged orders stores, apart from the generated ids.
SELECT purchase_order_number, sku, quantity, partner_id, purchase_order_date, date_added, customer_first_name,
    customer_last_name, address, city, state_id, zip, country_id, phone
FROM storable_orders JOIN order_items USING (purchase_order_number)
