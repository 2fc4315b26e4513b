-- uses: screened_lines
SELECT partner_id, date_trunc('hour', received_at) AS hour_start, count(*) AS n_lines, count(reason) AS n_rejected,
    try_cast(coalesce(sum(clean_quantity) FILTER (reason IS NULL), 0) AS BIGINT) AS units
FROM screened_lines GROUP BY 1, 2
