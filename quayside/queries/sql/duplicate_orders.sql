SELECT *
FROM (SELECT purchase_order_number, count(*) AS n_lines FROM order_lines WHERE purchase_order_number <> '' GROUP BY 1)
JOIN (
    SELECT purchase_order_number, count(*) AS n_stored, min(date_added) AS first_added, max(date_added) AS last_added
    FROM purchase_orders GROUP BY 1
) USING (purchase_order_number)
