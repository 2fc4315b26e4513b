-- uses: stored_totals
SELECT CASE grouping(country_id, state_id) WHEN 0 THEN 'state' WHEN 1 THEN 'country' ELSE 'all' END AS level,
    country_id, state_id,
    count(*) AS n_orders, count(DISTINCT partner_id) AS n_partners, coalesce(sum(total_quantity), 0)::BIGINT AS units
FROM stored_totals GROUP BY ROLLUP (country_id, state_id)
