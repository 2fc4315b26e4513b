-- uses: screened_lines
SELECT purchase_order_number, count(*) - count(reason) AS n_accepted, count(reason) AS n_rejected,
    count(DISTINCT clean_sku) - count(DISTINCT clean_sku) FILTER (reason IS NULL) AS n_lost_skus,
    CASE WHEN n_accepted = 0 THEN 'lost' WHEN n_lost_skus > 0 THEN 'partial' ELSE 'complete' END AS status
FROM (SELECT DISTINCT * FROM screened_lines WHERE purchase_order_number <> '') GROUP BY 1 HAVING count(reason) > 0
