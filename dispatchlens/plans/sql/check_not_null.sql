-- uses: stg_orders, stg_order_items, stg_products, logistics_efficiency, review_vs_latency, geo_delivery_delay, order_status_flow, seller_performance, customer_retention
SELECT table_name, check_name, column_name, violations, violations = 0 AS passed FROM (
SELECT 'staging.orders' AS table_name, 'not_null' AS check_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations FROM stg_orders
UNION ALL
SELECT 'staging.orders' AS table_name, 'not_null' AS check_name, 'order_status' AS column_name, CAST(COUNT(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS violations FROM stg_orders
UNION ALL
SELECT 'staging.orders' AS table_name, 'not_null' AS check_name, 'order_purchase_ts_utc' AS column_name, CAST(COUNT(*) FILTER (WHERE order_purchase_ts_utc IS NULL) AS BIGINT) AS violations FROM stg_orders
UNION ALL
SELECT 'staging.order_items' AS table_name, 'not_null' AS check_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations FROM stg_order_items
UNION ALL
SELECT 'staging.order_items' AS table_name, 'not_null' AS check_name, 'order_item_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS violations FROM stg_order_items
UNION ALL
SELECT 'staging.order_items' AS table_name, 'not_null' AS check_name, 'product_id' AS column_name, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS violations FROM stg_order_items
UNION ALL
SELECT 'staging.order_items' AS table_name, 'not_null' AS check_name, 'seller_id' AS column_name, CAST(COUNT(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS violations FROM stg_order_items
UNION ALL
SELECT 'staging.order_items' AS table_name, 'not_null' AS check_name, 'price' AS column_name, CAST(COUNT(*) FILTER (WHERE price IS NULL) AS BIGINT) AS violations FROM stg_order_items
UNION ALL
SELECT 'staging.order_items' AS table_name, 'not_null' AS check_name, 'freight_value' AS column_name, CAST(COUNT(*) FILTER (WHERE freight_value IS NULL) AS BIGINT) AS violations FROM stg_order_items
UNION ALL
SELECT 'staging.products' AS table_name, 'not_null' AS check_name, 'product_id' AS column_name, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS violations FROM stg_products
UNION ALL
SELECT 'mart.logistics_efficiency' AS table_name, 'not_null' AS check_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations FROM logistics_efficiency
UNION ALL
SELECT 'mart.review_vs_latency' AS table_name, 'not_null' AS check_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations FROM review_vs_latency
UNION ALL
SELECT 'mart.review_vs_latency' AS table_name, 'not_null' AS check_name, 'latency_days' AS column_name, CAST(COUNT(*) FILTER (WHERE latency_days IS NULL) AS BIGINT) AS violations FROM review_vs_latency
UNION ALL
SELECT 'mart.geo_delivery_delay' AS table_name, 'not_null' AS check_name, 'customer_state' AS column_name, CAST(COUNT(*) FILTER (WHERE customer_state IS NULL) AS BIGINT) AS violations FROM geo_delivery_delay
UNION ALL
SELECT 'mart.geo_delivery_delay' AS table_name, 'not_null' AS check_name, 'avg_delay_days' AS column_name, CAST(COUNT(*) FILTER (WHERE avg_delay_days IS NULL) AS BIGINT) AS violations FROM geo_delivery_delay
UNION ALL
SELECT 'mart.geo_delivery_delay' AS table_name, 'not_null' AS check_name, 'delivered_orders' AS column_name, CAST(COUNT(*) FILTER (WHERE delivered_orders IS NULL) AS BIGINT) AS violations FROM geo_delivery_delay
UNION ALL
SELECT 'mart.order_status_flow' AS table_name, 'not_null' AS check_name, 'source_status' AS column_name, CAST(COUNT(*) FILTER (WHERE source_status IS NULL) AS BIGINT) AS violations FROM order_status_flow
UNION ALL
SELECT 'mart.order_status_flow' AS table_name, 'not_null' AS check_name, 'target_status' AS column_name, CAST(COUNT(*) FILTER (WHERE target_status IS NULL) AS BIGINT) AS violations FROM order_status_flow
UNION ALL
SELECT 'mart.order_status_flow' AS table_name, 'not_null' AS check_name, 'order_count' AS column_name, CAST(COUNT(*) FILTER (WHERE order_count IS NULL) AS BIGINT) AS violations FROM order_status_flow
UNION ALL
SELECT 'mart.seller_performance' AS table_name, 'not_null' AS check_name, 'seller_id' AS column_name, CAST(COUNT(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS violations FROM seller_performance
UNION ALL
SELECT 'mart.customer_retention' AS table_name, 'not_null' AS check_name, 'customer_unique_id' AS column_name, CAST(COUNT(*) FILTER (WHERE customer_unique_id IS NULL) AS BIGINT) AS violations FROM customer_retention
UNION ALL
SELECT 'mart.customer_retention' AS table_name, 'not_null' AS check_name, 'first_purchase_ts_utc' AS column_name, CAST(COUNT(*) FILTER (WHERE first_purchase_ts_utc IS NULL) AS BIGINT) AS violations FROM customer_retention
UNION ALL
SELECT 'mart.customer_retention' AS table_name, 'not_null' AS check_name, 'has_second_purchase' AS column_name, CAST(COUNT(*) FILTER (WHERE has_second_purchase IS NULL) AS BIGINT) AS violations FROM customer_retention
) AS checks
