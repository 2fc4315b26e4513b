SELECT line_id, CASE WHEN sku NOT LIKE 'SKU %' THEN regexp_replace(sku, '^S|-R|-S|-P|-FBA', '', 'g') END AS base_sku
FROM order_lines
