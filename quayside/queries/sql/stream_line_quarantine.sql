-- uses: screened_lines
SELECT DISTINCT line_id, partner_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'quarantine' END AS destination,
    reason,
    clean_sku AS sku, clean_quantity AS quantity
FROM screened_lines
