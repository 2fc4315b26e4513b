-- uses: international_accounts
WITH deliveries AS (
    SELECT DISTINCT l.*, account_id, purchase_order_number AS number
    FROM file_ledger l JOIN file_items ON purchase_order_file_id = id
    LEFT JOIN international_accounts USING (partner_id)
)
SELECT o.id, o.partner_id, purchase_order_number, d.id AS file_id, file_name, loaded_at
FROM purchase_orders o LEFT JOIN deliveries d
    ON number = purchase_order_number AND o.partner_id IN (d.partner_id, account_id) AND loaded_at <= date_added
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY loaded_at DESC, d.id DESC) = 1
