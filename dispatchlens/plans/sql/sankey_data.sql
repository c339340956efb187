-- uses: order_status_flow
SELECT source_status AS source, target_status AS target, order_count AS value
FROM order_status_flow
ORDER BY source, target
