-- uses: stg_orders, stg_order_items
WITH pairs AS (SELECT DISTINCT seller_id, order_id FROM stg_order_items)
SELECT p.seller_id, o.order_id, o.customer_id, o.order_purchase_ts_utc, o.order_estimated_delivery_ts_utc,
  CAST(trunc((epoch(o.order_delivered_customer_ts_utc) - epoch(o.order_purchase_ts_utc)) / 86400) AS DOUBLE) AS delivery_days,
  CAST(trunc((epoch(o.order_delivered_customer_ts_utc) - epoch(o.order_estimated_delivery_ts_utc)) / 86400) AS DOUBLE) AS delay_days
FROM pairs p
JOIN stg_orders o ON p.order_id = o.order_id
WHERE o.order_status = 'delivered'
  AND o.order_purchase_ts_utc IS NOT NULL
  AND o.order_delivered_customer_ts_utc IS NOT NULL
