WITH stripped AS (
    SELECT line_id, regexp_replace(coalesce(country, ''), '[^A-Za-z]', '', 'g') AS c,
        regexp_replace(coalesce(state, ''), '[^A-Za-z]', '', 'g') AS s
    FROM order_lines
), located AS (
    SELECT *, (
        SELECT min(id) FROM countries
        WHERE id IN (SELECT country_id FROM states)
            AND list_has_any([upper(c), upper(c[1]) || lower(c[2:])], [name, two_letter_code, three_letter_code])
    ) AS found_id
    FROM stripped
), coded AS (
    SELECT *, CASE
        WHEN found_id IS NULL THEN NULL
        WHEN length(s) <= 2 THEN upper(s)
        ELSE coalesce((SELECT arg_max(code, id) FROM states
            WHERE country_id = found_id AND name = upper(s[1]) || lower(s[2:])), s)
    END AS state
    FROM located
)
SELECT line_id, two_letter_code AS country, state, found_id AS country_id,
    (SELECT min(states.id) FROM states WHERE states.country_id = found_id AND code = state) AS state_id
FROM coded LEFT JOIN countries ON countries.id = found_id
