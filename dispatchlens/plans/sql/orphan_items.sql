-- uses: stg_orders, stg_order_items
SELECT i.*
FROM stg_order_items i
WHERE NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = i.order_id)
