-- uses: stg_order_items
SELECT 'staging.order_items' AS table_name, 'freight cannot exceed 100% of item price' AS check_name,
  CAST(NULL AS VARCHAR) AS column_name, v AS violations, v = 0 AS passed
FROM (
  SELECT CAST(COUNT(*) FILTER (WHERE freight_value > price) AS BIGINT) AS v FROM stg_order_items
) AS c
