SELECT file_path, first_value(file_path) OVER (PARTITION BY file_bytes ORDER BY landed_at, file_path) AS original_path,
    count(*) OVER (PARTITION BY file_bytes) AS n_copies, octet_length(file_bytes) AS n_bytes
FROM landing_files WHERE octet_length(file_bytes) > 0
QUALIFY file_path <> original_path
