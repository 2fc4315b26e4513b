WITH daily AS (SELECT partner_id, date_added::DATE AS day, count(*) AS n_orders FROM purchase_orders GROUP BY 1, 2)
SELECT d.*, coalesce(sum(p.n_orders) FILTER (p.day BETWEEN d.day - 28 AND d.day - 1), 0)::BIGINT AS prior_orders
FROM daily d JOIN daily p USING (partner_id)
WHERE d.n_orders >= 10 GROUP BY 1, 2, 3 HAVING d.day - min(p.day) >= 28 AND 7 * d.n_orders > prior_orders
