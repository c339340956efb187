-- uses: stg_orders
WITH late AS (
  SELECT DISTINCT order_id, order_delivered_carrier_ts_utc AS handed,
    CAST(trunc((epoch(order_delivered_customer_ts_utc) - epoch(order_estimated_delivery_ts_utc)) / 86400) AS DOUBLE) AS latency_days
  FROM stg_orders WHERE order_status = 'delivered'
), deadlines AS (
  SELECT order_id, max(strptime(nullif(shipping_limit_date, ''), '%Y-%m-%d %H:%M:%S')) AS deadline FROM order_items GROUP BY order_id
), measured AS (
  SELECT order_id, latency_days, (epoch(handed) - epoch(deadline)) / 3600 AS handover_delay_hours
  FROM late LEFT JOIN deadlines USING (order_id) WHERE latency_days > 0
)
SELECT *, CASE WHEN handover_delay_hours > 0 THEN 'seller' WHEN handover_delay_hours <= 0 THEN 'carrier' END AS cause FROM measured
