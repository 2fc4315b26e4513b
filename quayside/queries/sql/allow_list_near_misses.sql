-- uses: filter_allowed_skus
SELECT partner_id, i.sku, min(a.sku) AS listed_sku, count(DISTINCT purchase_order_number) AS n_orders,
    count(DISTINCT purchase_order_number) FILTER (NOT order_kept) AS n_emptied_orders
FROM filter_allowed_skus i JOIN allowed_skus a USING (partner_id)
WHERE NOT is_allowed AND regexp_replace(upper(replace(i.sku, ' ', '')), '^S|-R|-S|-P|-FBA', '', 'g')
    = regexp_replace(upper(replace(a.sku, ' ', '')), '^S|-R|-S|-P|-FBA', '', 'g')
GROUP BY 1, 2
