-- uses: stg_orders, stg_products, logistics_efficiency, review_vs_latency, seller_performance, customer_retention
SELECT table_name, check_name, column_name, violations, violations = 0 AS passed FROM (
SELECT 'staging.orders' AS table_name, 'unique' AS check_name, 'order_id' AS column_name, CAST(COUNT(order_id) - COUNT(DISTINCT order_id) AS BIGINT) AS violations FROM stg_orders
UNION ALL
SELECT 'staging.products' AS table_name, 'unique' AS check_name, 'product_id' AS column_name, CAST(COUNT(product_id) - COUNT(DISTINCT product_id) AS BIGINT) AS violations FROM stg_products
UNION ALL
SELECT 'mart.logistics_efficiency' AS table_name, 'unique' AS check_name, 'order_id' AS column_name, CAST(COUNT(order_id) - COUNT(DISTINCT order_id) AS BIGINT) AS violations FROM logistics_efficiency
UNION ALL
SELECT 'mart.review_vs_latency' AS table_name, 'unique' AS check_name, 'order_id' AS column_name, CAST(COUNT(order_id) - COUNT(DISTINCT order_id) AS BIGINT) AS violations FROM review_vs_latency
UNION ALL
SELECT 'mart.seller_performance' AS table_name, 'unique' AS check_name, 'seller_id' AS column_name, CAST(COUNT(seller_id) - COUNT(DISTINCT seller_id) AS BIGINT) AS violations FROM seller_performance
UNION ALL
SELECT 'mart.customer_retention' AS table_name, 'unique' AS check_name, 'customer_unique_id' AS column_name, CAST(COUNT(customer_unique_id) - COUNT(DISTINCT customer_unique_id) AS BIGINT) AS violations FROM customer_retention
) AS checks
