-- uses: order_headers, order_items, international_accounts
WITH routed AS (
    SELECT *, CASE
        WHEN NOT EXISTS (SELECT 1 FROM states WHERE is_excluded AND code = state) THEN 'ship'
        WHEN account_id IS NOT NULL THEN 'international'
        ELSE 'unable'
    END AS route
    FROM order_headers LEFT JOIN international_accounts USING (partner_id)
), totals AS (
    SELECT purchase_order_number, count(*) AS n_items, try_cast(sum(quantity) AS BIGINT) AS total_quantity
    FROM order_items GROUP BY 1
)
SELECT purchase_order_number, partner_id AS source_partner_id,
    CASE WHEN route = 'international' THEN account_id ELSE partner_id END AS partner_id,
    country, state, route, n_items, total_quantity
FROM routed JOIN totals USING (purchase_order_number)
