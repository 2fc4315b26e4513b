WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size
    FROM (SELECT DISTINCT purchase_order_file_id AS id, purchase_order_number FROM file_items) QUALIFY size > 1
)
SELECT a.id AS left_id, b.id AS right_id, count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b USING (purchase_order_number) WHERE a.id < b.id
GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
