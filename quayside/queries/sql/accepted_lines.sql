-- uses: screened_lines
-- Each accepted line once, numbered in line order.
SELECT l.*, row_number() OVER (ORDER BY p.name NULLS FIRST, file_name, row_no, line_id) AS place
FROM (SELECT DISTINCT * FROM screened_lines WHERE reason IS NULL) l LEFT JOIN partners p ON p.id = l.partner_id
