-- uses: order_status_flow
SELECT source_status, target_status, order_count FROM order_status_flow
