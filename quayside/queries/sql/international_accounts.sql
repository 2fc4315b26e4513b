SELECT min(id) FILTER (NOT contains(lower(name), 'international')) AS partner_id,
    max(id) FILTER (contains(lower(name), 'international')) AS account_id
FROM partners WHERE code IS NOT NULL GROUP BY code
