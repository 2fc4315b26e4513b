WITH dated AS (
    SELECT *, coalesce(
        try_strptime(regexp_extract(purchase_order_date, '^(\d{4}-\d\d-\d\d)($|[ T])', 1), '%Y-%m-%d'),
        try_strptime(regexp_extract(purchase_order_date, '^(\d\d?/\d\d?/\d{4})($|[ T])', 1), '%m/%d/%Y'))::DATE
            AS ordered_on,
        CASE WHEN year(ordered_on) BETWEEN 1900 AND 2999 THEN received_at::DATE - ordered_on END AS lag_days
    FROM order_lines
)
SELECT partner_id, CASE
    WHEN coalesce(purchase_order_date, '') = '' THEN 'missing'
    WHEN lag_days IS NULL THEN 'unreadable'
    WHEN lag_days < 0 THEN 'future'
    WHEN lag_days < 2 THEN '0-1'
    WHEN lag_days < 8 THEN '2-7'
    ELSE '8+'
END AS bucket, count(*) AS n_lines, max(lag_days)::INT AS max_lag_days
FROM dated GROUP BY 1, 2
