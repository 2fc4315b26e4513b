-- uses: route_shipping
WITH feeds AS (
    SELECT partner_id, count(DISTINCT file_name) AS n_files, count(*) AS n_lines, count(reason) AS n_rejected,
        count(reason) / count(*) AS reject_rate
    FROM screened_lines GROUP BY 1
)
SELECT f.partner_id, name AS partner_name, n_files, n_lines, n_rejected, reject_rate,
    rank() OVER (ORDER BY reject_rate)::INT AS quality_rank,
    (SELECT count(*) FROM route_shipping WHERE source_partner_id = f.partner_id AND route = 'ship') AS n_ship,
    (SELECT count(*) FROM route_shipping WHERE source_partner_id = f.partner_id AND route = 'international')
        AS n_international,
    (SELECT count(*) FROM route_shipping WHERE source_partner_id = f.partner_id AND route = 'unable') AS n_unable
FROM feeds f LEFT JOIN partners ON id = f.partner_id
