-- uses: stg_orders
SELECT 'staging.orders' AS table_name, 'accepted_values' AS check_name, 'order_status' AS column_name,
  v AS violations, v = 0 AS passed
FROM (
  SELECT CAST(COUNT(*) FILTER (WHERE order_status IS NOT NULL AND order_status NOT IN
    ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')) AS BIGINT) AS v
  FROM stg_orders
) AS c
