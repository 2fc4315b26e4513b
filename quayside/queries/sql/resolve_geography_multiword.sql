WITH stripped AS (
    SELECT line_id, upper(regexp_replace(coalesce(country, ''), '[^A-Za-z]', '', 'g')) AS c,
        regexp_replace(coalesce(state, ''), '[^A-Za-z]', '', 'g') AS s
    FROM order_lines
), located AS (
    SELECT *, (
        SELECT min(id) FROM countries
        WHERE c <> '' AND id IN (SELECT country_id FROM states) AND list_contains(
            list_transform([name, two_letter_code, three_letter_code],
                lambda x: upper(regexp_replace(x, '[^A-Za-z]', '', 'g'))), c)
    ) AS found_id
    FROM stripped
)
SELECT line_id, two_letter_code AS country, CASE
    WHEN found_id IS NULL THEN NULL
    WHEN length(s) <= 2 THEN upper(s)
    ELSE coalesce((
        SELECT arg_max(code, states.id) FROM states
        WHERE country_id = found_id AND upper(regexp_replace(states.name, '[^A-Za-z]', '', 'g')) = upper(s)
    ), s)
END AS state
FROM located LEFT JOIN countries ON countries.id = found_id
