SELECT line_id, regexp_extract('0' || runs.a || runs.b || runs.c, '^0*(.+)', 1) AS phone_number
FROM (
    SELECT line_id,
        regexp_extract(coalesce(phone, ''), '\+?\d+[\s\v-]?(\d+)[\s\v-]?(\d+)[\s\v-]?(\d+)', ['a', 'b', 'c']) AS runs
    FROM order_lines
)
