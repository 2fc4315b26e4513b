-- uses: accepted_lines
SELECT purchase_order_number, partner_id, count(*) AS n_lines,
    count(*) OVER (PARTITION BY purchase_order_number) AS n_partners,
    min(place) = min(min(place)) OVER (PARTITION BY purchase_order_number) AS owns_order
FROM accepted_lines GROUP BY 1, 2 QUALIFY n_partners > 1
