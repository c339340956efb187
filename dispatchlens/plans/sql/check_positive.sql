-- uses: stg_order_items, logistics_efficiency, geo_delivery_delay, order_status_flow
SELECT table_name, check_name, column_name, violations, violations = 0 AS passed FROM (
SELECT 'staging.order_items' AS table_name, 'positive' AS check_name, 'order_item_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_item_id <= 0) AS BIGINT) AS violations FROM stg_order_items
UNION ALL
SELECT 'staging.order_items' AS table_name, 'positive' AS check_name, 'price' AS column_name, CAST(COUNT(*) FILTER (WHERE price <= 0) AS BIGINT) AS violations FROM stg_order_items
UNION ALL
SELECT 'staging.order_items' AS table_name, 'positive' AS check_name, 'freight_value' AS column_name, CAST(COUNT(*) FILTER (WHERE freight_value <= 0) AS BIGINT) AS violations FROM stg_order_items
UNION ALL
SELECT 'mart.logistics_efficiency' AS table_name, 'positive' AS check_name, 'delivery_days_actual' AS column_name, CAST(COUNT(*) FILTER (WHERE delivery_days_actual <= 0) AS BIGINT) AS violations FROM logistics_efficiency
UNION ALL
SELECT 'mart.logistics_efficiency' AS table_name, 'positive' AS check_name, 'delivery_days_estimated' AS column_name, CAST(COUNT(*) FILTER (WHERE delivery_days_estimated <= 0) AS BIGINT) AS violations FROM logistics_efficiency
UNION ALL
SELECT 'mart.logistics_efficiency' AS table_name, 'positive' AS check_name, 'freight_ratio' AS column_name, CAST(COUNT(*) FILTER (WHERE freight_ratio <= 0) AS BIGINT) AS violations FROM logistics_efficiency
UNION ALL
SELECT 'mart.geo_delivery_delay' AS table_name, 'positive' AS check_name, 'delivered_orders' AS column_name, CAST(COUNT(*) FILTER (WHERE delivered_orders <= 0) AS BIGINT) AS violations FROM geo_delivery_delay
UNION ALL
SELECT 'mart.order_status_flow' AS table_name, 'positive' AS check_name, 'order_count' AS column_name, CAST(COUNT(*) FILTER (WHERE order_count <= 0) AS BIGINT) AS violations FROM order_status_flow
) AS checks
