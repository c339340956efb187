-- uses: stg_orders, stg_order_items
SELECT 'staging.order_items' AS table_name, 'all order_item rows map to orders' AS check_name,
  CAST(NULL AS VARCHAR) AS column_name, v AS violations, v = 0 AS passed
FROM (
  SELECT CAST(COUNT(*) AS BIGINT) AS v
  FROM stg_order_items i
  WHERE NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = i.order_id)
) AS c
