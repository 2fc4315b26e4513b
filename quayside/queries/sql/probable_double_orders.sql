-- uses: item_sets
WITH described AS (
    SELECT *, upper(regexp_replace(address, '[^A-Za-z0-9]', '', 'g')) AS address_key
    FROM purchase_orders JOIN item_sets USING (id)
)
SELECT o.id, partner_id, e.id AS earlier_id, (epoch_us(o.date_added) - epoch_us(e.date_added)) // 1000000 AS gap_seconds
FROM described o JOIN described e USING (partner_id, zip, address_key, goods)
WHERE address_key <> '' AND o.purchase_order_number <> e.purchase_order_number
    AND (e.date_added, e.id) < (o.date_added, o.id) AND e.date_added >= o.date_added - INTERVAL 48 HOURS
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY e.date_added DESC, e.id DESC) = 1
