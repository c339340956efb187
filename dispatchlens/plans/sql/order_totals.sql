-- uses: stg_order_items
SELECT order_id, SUM(price) AS items_price_total, SUM(freight_value) AS freight_total, COUNT(*) AS item_rows
FROM stg_order_items
GROUP BY order_id
