-- uses: stg_orders
SELECT order_status, COUNT(*) AS orders, COUNT(DISTINCT order_id) AS distinct_orders,
  COUNT(*) / (SELECT COUNT(*) FROM stg_orders) AS share
FROM stg_orders
GROUP BY order_status
