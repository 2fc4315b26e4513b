-- uses: accepted_lines
WITH arrivals AS (
    SELECT partner_id, purchase_order_number, received_at, min(line_id) AS line_id FROM accepted_lines GROUP BY 1, 2, 3
)
SELECT r.line_id, r.partner_id, reason, a.line_id AS follow_up_line_id,
    (epoch_us(a.received_at) - epoch_us(r.received_at)) // 1000000 AS wait_seconds
FROM (SELECT DISTINCT * FROM screened_lines WHERE reason IS NOT NULL) r
ASOF LEFT JOIN arrivals a
    ON a.partner_id = r.partner_id AND a.purchase_order_number = r.purchase_order_number
        AND a.received_at > r.received_at
