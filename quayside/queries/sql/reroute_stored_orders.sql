-- uses: international_accounts
SELECT o.id, s.code AS state, partner_id AS source_partner_id,
    CASE WHEN account_id IS NULL THEN 'unable' ELSE 'international' END AS route,
    coalesce(account_id, partner_id) AS partner_id
FROM purchase_orders o JOIN states s ON s.id = o.state_id LEFT JOIN international_accounts USING (partner_id)
WHERE s.code IN (SELECT code FROM states WHERE is_excluded)
    AND o.partner_id NOT IN (SELECT id FROM partners WHERE contains(lower(name), 'international'))
