-- uses: partner_config
SELECT file_path, folder, parts[3] AS file_name, partner_id, partner_name, octet_length(file_bytes) AS n_bytes
FROM (SELECT *, string_split(file_path, '/') AS parts FROM landing_files) JOIN partner_config ON folder = parts[1]
WHERE len(parts) = 3 AND parts[2] = 'orders' AND parts[3] <> ''
