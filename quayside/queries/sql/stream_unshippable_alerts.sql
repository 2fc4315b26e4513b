-- uses: accepted_lines, international_accounts
SELECT DISTINCT partner_id, purchase_order_number, clean_state AS state
FROM accepted_lines LEFT JOIN international_accounts USING (partner_id)
WHERE account_id IS NULL AND clean_state IN (SELECT code FROM states WHERE is_excluded)
