-- uses: screened_lines
WITH misses AS (
    SELECT CASE WHEN country_id IS NULL THEN 'country' ELSE 'state' END AS kind, coalesce(clean_country, '') AS country,
        upper(regexp_replace(coalesce(CASE WHEN country_id IS NULL THEN country ELSE state END, ''),
            '[^A-Za-z]', '', 'g')) AS spelling,
        count(*) AS n_lines, count(DISTINCT partner_id) AS n_partners
    FROM screened_lines WHERE state_id IS NULL GROUP BY 1, 2, 3
), candidates AS (
    SELECT 'country' AS kind, '' AS country, id, name FROM countries
    UNION ALL
    SELECT 'state', two_letter_code, s.id, s.name FROM states s JOIN countries c ON c.id = country_id
), measured AS (
    SELECT *, levenshtein(spelling, upper(regexp_replace(name, '[^A-Za-z]', '', 'g'))) AS edits
    FROM misses LEFT JOIN candidates USING (kind, country)
)
SELECT kind, country, spelling, n_lines, n_partners, first(name ORDER BY edits, id) FILTER (edits <= 2) AS suggestion
FROM measured GROUP BY 1, 2, 3, 4, 5
