-- uses: order_headers
SELECT line_id, purchase_order_number, first_line_id, concat_ws(',',
    CASE WHEN clean_first_name <> h.customer_first_name THEN 'customer_first_name' END,
    CASE WHEN clean_last_name <> h.customer_last_name THEN 'customer_last_name' END,
    CASE WHEN clean_address <> h.address THEN 'address' END,
    CASE WHEN clean_city <> h.city THEN 'city' END,
    CASE WHEN clean_country IS DISTINCT FROM h.country THEN 'country' END,
    CASE WHEN clean_state IS DISTINCT FROM h.state THEN 'state' END,
    CASE WHEN clean_zip <> h.zip THEN 'zip' END
) AS differing_columns
FROM accepted_lines JOIN order_headers h USING (purchase_order_number) WHERE differing_columns <> ''
