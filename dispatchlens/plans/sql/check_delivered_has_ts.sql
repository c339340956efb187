-- uses: stg_orders
SELECT 'staging.orders' AS table_name, 'delivered orders must have delivered timestamp' AS check_name,
  CAST(NULL AS VARCHAR) AS column_name, v AS violations, v = 0 AS passed
FROM (
  SELECT CAST(COUNT(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_ts_utc IS NULL) AS BIGINT) AS v
  FROM stg_orders
) AS c
