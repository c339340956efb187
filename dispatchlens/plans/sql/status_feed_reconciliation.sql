WITH o AS (
  SELECT DISTINCT order_id, order_status, nullif(order_delivered_customer_date, '') AS time_text FROM shop_orders
), f AS (
  SELECT DISTINCT order_id, change_sequential AS n, order_status, nullif(changed_at, '') AS time_text FROM order_status_changes
), latest AS (
  SELECT order_id, order_status FROM f QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY n DESC) = 1
), arrival AS (
  SELECT order_id, time_text FROM f WHERE order_status = 'delivered' QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY n DESC) = 1
)
SELECT order_id, 'no_order' AS issue, NULL AS order_value, order_status AS feed_value FROM latest ANTI JOIN o USING (order_id)
UNION ALL
SELECT order_id, 'no_history', order_status, NULL FROM o ANTI JOIN latest USING (order_id)
UNION ALL
SELECT order_id, 'status', o.order_status, l.order_status FROM o JOIN latest l USING (order_id) WHERE o.order_status <> l.order_status
UNION ALL
SELECT order_id, 'delivery_time', o.time_text, a.time_text FROM o JOIN arrival a USING (order_id)
WHERE o.order_status = 'delivered' AND o.time_text IS DISTINCT FROM a.time_text
