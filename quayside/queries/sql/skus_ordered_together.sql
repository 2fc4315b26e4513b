WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS n
    FROM (SELECT DISTINCT purchase_order_id, sku FROM purchase_order_items WHERE quantity > 0 AND sku <> '')
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS n_together, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT purchase_order_id) FROM entries) / (a.n * b.n) AS lift
FROM entries a JOIN entries b USING (purchase_order_id) WHERE a.sku < b.sku
GROUP BY a.sku, b.sku, a.n, b.n HAVING count(*) >= 3
