-- uses: screened_lines
SELECT line_id, partner_id, reason, missing_columns FROM screened_lines
