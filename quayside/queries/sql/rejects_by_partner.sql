-- uses: screened_lines
SELECT partner_id, reason, missing_columns, name AS partner_name, count(*) AS n_lines,
    count(DISTINCT file_name) AS n_files,
    min(line_id) AS first_line_id
FROM screened_lines LEFT JOIN partners ON id = partner_id WHERE reason IS NOT NULL GROUP BY 1, 2, 3, 4
