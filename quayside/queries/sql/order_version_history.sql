-- uses: item_sets
WITH contents AS (
    SELECT *, {address: address, city: city, zip: zip, state: state_id, country: country_id, goods: goods} AS content
    FROM purchase_orders LEFT JOIN item_sets USING (id)
), marked AS (
    SELECT *, content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY partner_id, purchase_order_number ORDER BY date_added, id) AS is_start
    FROM contents
), numbered AS (
    SELECT *,
        sum(is_start::INT) OVER (PARTITION BY partner_id, purchase_order_number ORDER BY date_added, id)::BIGINT
            AS version
    FROM marked
), versions AS (
    SELECT partner_id, purchase_order_number, version, min(id) FILTER (is_start) AS first_order_id,
        min(date_added) AS valid_from, count(*) AS n_orders
    FROM numbered GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (n_orders),
    lead(valid_from) OVER (PARTITION BY partner_id, purchase_order_number ORDER BY version) AS valid_to,
    n_orders
FROM versions
