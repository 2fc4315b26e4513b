SELECT partner_id, row_number() OVER (PARTITION BY partner_id ORDER BY sum(quantity) DESC, sku)::INT AS sku_rank, sku,
    sum(quantity)::BIGINT AS units, sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY partner_id) AS share
FROM purchase_orders JOIN purchase_order_items ON purchase_order_id = id
WHERE quantity > 0 AND sku <> '' GROUP BY partner_id, sku QUALIFY sku_rank <= 10
