WITH weeks AS (
    SELECT regexp_replace(sku, '^S|-R|-S|-P|-FBA', '', 'g') AS base_sku,
        date_trunc('week', date_added)::DATE AS week_start,
        sum(quantity)::BIGINT AS units, count(DISTINCT id) AS n_orders, count(DISTINCT partner_id) AS n_partners
    FROM purchase_orders JOIN purchase_order_items ON purchase_order_id = id
    WHERE quantity > 0 AND sku NOT LIKE 'SKU %' GROUP BY 1, 2
)
SELECT *,
    sum(units) OVER (PARTITION BY base_sku ORDER BY week_start RANGE INTERVAL 21 DAYS PRECEDING)::BIGINT
        AS units_4_weeks
FROM weeks WHERE base_sku <> ''
