-- uses: order_headers, order_items
SELECT *, bool_or(is_allowed) OVER (PARTITION BY purchase_order_number) AS order_kept
FROM (
    SELECT i.*, h.partner_id,
        h.partner_id NOT IN (SELECT partner_id FROM allowed_skus)
            OR EXISTS (SELECT 1 FROM allowed_skus a WHERE a.partner_id = h.partner_id AND a.sku = i.sku) AS is_allowed
    FROM order_items i JOIN order_headers h USING (purchase_order_number)
)
