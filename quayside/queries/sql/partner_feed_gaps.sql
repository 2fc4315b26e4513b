WITH active AS (
    SELECT DISTINCT partner_id, loaded_at::DATE AS day, max(loaded_at::DATE) OVER () AS last_day FROM file_ledger
), stretches AS (
    SELECT *, day + 1 AS gap_start,
        coalesce(lead(day) OVER (PARTITION BY partner_id ORDER BY day) - 1, last_day) AS gap_end
    FROM active
)
SELECT partner_id, gap_start, gap_end, (gap_end - day)::INT AS n_days, gap_end = last_day AS is_open
FROM stretches WHERE gap_end - day >= 3
