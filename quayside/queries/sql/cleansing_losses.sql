-- uses: screened_lines
WITH losses AS (
    SELECT partner_id, line_id, unnest([
        CASE WHEN coalesce(zip, '') = '' THEN 'zip_invented' END,
        CASE WHEN replace(zip[6:], ' ', '') <> '' AND NOT regexp_full_match(zip[1:6], '\d{5}[ -]') THEN 'zip_cut' END,
        CASE WHEN regexp_matches(regexp_replace(city, '[A-Za-z]', '', 'g'), '\pL') THEN 'city_letters_dropped' END,
        CASE WHEN phone_digits LIKE '0%' THEN 'phone_zeros_dropped' END,
        CASE WHEN regexp_matches(phone, '(?s)\d.*[A-Za-z].*\d') THEN 'phone_extension_joined' END,
        CASE WHEN clean_country IS NULL THEN 'destination_dropped' END
    ]) AS loss
    FROM screened_lines WHERE reason IS NULL
)
SELECT partner_id, loss, count(*) AS n_lines, min(line_id) AS first_line_id
FROM losses WHERE loss IS NOT NULL GROUP BY 1, 2
