WITH uploads AS (
    SELECT split_part(file_path, '/', 1) AS folder, landed_at, octet_length(file_bytes) AS n_bytes FROM landing_files
), marked AS (
    SELECT *, landed_at > lag(landed_at) OVER (PARTITION BY folder ORDER BY landed_at) + INTERVAL 30 MINUTES AS is_start
    FROM uploads
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY folder ORDER BY landed_at) AS session FROM marked
)
SELECT folder, min(landed_at) AS first_landed, max(landed_at) AS last_landed, count(*) AS n_files,
    sum(n_bytes)::BIGINT AS n_bytes
FROM numbered GROUP BY folder, session
