-- uses: cleaned_cells, resolve_geography
SELECT l.*, g.country AS clean_country, g.state AS clean_state, g.country_id, g.state_id,
    concat_ws(',',
        CASE WHEN coalesce(purchase_order_number, '') = '' THEN 'purchase_order_number' END,
        CASE WHEN coalesce(customer_first_name, '') = '' THEN 'customer_first_name' END,
        CASE WHEN coalesce(address_1, '') = '' THEN 'address_1' END,
        CASE WHEN clean_city = '' THEN 'city' END,
        CASE WHEN g.country = '' THEN 'country' END,
        CASE WHEN g.state = '' THEN 'state' END,
        CASE WHEN coalesce(sku, '') = '' THEN 'sku' END,
        CASE WHEN coalesce(quantity, '') = '' THEN 'quantity' END
    ) AS missing_columns,
    CASE WHEN missing_columns <> '' THEN 'Missing required columns'
         WHEN NOT regexp_full_match(clean_sku, '[A-Za-z0-9/-]*') THEN 'Sku has invalid characters'
         WHEN clean_quantity IS NULL THEN 'Quantity is not an integer'
    END AS reason
FROM cleaned_cells l JOIN (SELECT DISTINCT * FROM resolve_geography) g USING (line_id)
