SELECT line_id,
    CASE WHEN letters = upper(letters) THEN letters[1] || lower(letters[2:]) ELSE letters END AS city_letters
FROM (SELECT line_id, regexp_replace(coalesce(city, ''), '[^A-Za-z]', '', 'g') AS letters FROM order_lines)
