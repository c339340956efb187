-- uses: stg_orders
WITH c AS (
  SELECT COUNT(*) AS orders,
    COUNT(*) FILTER (WHERE order_status = 'canceled') AS canceled,
    COUNT(*) FILTER (WHERE order_status = 'unavailable') AS unavailable,
    COUNT(*) FILTER (WHERE order_status = 'delivered') AS delivered
  FROM stg_orders
)
SELECT orders, canceled, unavailable, delivered,
  CASE WHEN orders > 0 THEN canceled / orders END AS share_canceled,
  CASE WHEN orders > 0 THEN unavailable / orders END AS share_unavailable,
  CASE WHEN orders > 0 THEN delivered / orders END AS share_delivered
FROM c
