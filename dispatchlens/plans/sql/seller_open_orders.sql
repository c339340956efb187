-- uses: stg_orders, stg_order_items
WITH p AS (
  SELECT DISTINCT i.seller_id, o.order_id, o.order_purchase_ts_utc AS bought, o.order_delivered_carrier_ts_utc AS handed
  FROM stg_orders o JOIN stg_order_items i ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_ts_utc IS NOT NULL AND o.order_delivered_carrier_ts_utc IS NOT NULL
)
SELECT a.seller_id, a.order_id,
  (SELECT count(*) FROM p b WHERE b.seller_id = a.seller_id AND b.order_id <> a.order_id AND b.bought < a.bought AND b.handed > a.bought) AS open_orders,
  (epoch(a.handed) - epoch(a.bought)) / 3600 AS handover_hours
FROM p a
