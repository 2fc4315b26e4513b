SELECT purchase_order_id AS id, list({sku: sku, quantity: quantity} ORDER BY sku, quantity) AS goods
FROM (SELECT DISTINCT * FROM purchase_order_items) GROUP BY 1
