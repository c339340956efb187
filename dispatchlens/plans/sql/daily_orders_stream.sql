-- uses: stg_orders
SELECT date_trunc('day', order_purchase_ts_utc) AS window_start, COUNT(*) AS order_rows,
  COUNT(DISTINCT order_id) AS distinct_orders,
  COUNT(*) FILTER (WHERE order_status = 'delivered') AS delivered_rows
FROM stg_orders
WHERE order_purchase_ts_utc IS NOT NULL
GROUP BY window_start
