-- uses: stg_orders
SELECT o.*, c.customer_unique_id
FROM stg_orders o
JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_purchase_ts_utc IS NOT NULL
  AND o.order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved')
