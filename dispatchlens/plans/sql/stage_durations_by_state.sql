-- uses: stg_orders
SELECT c.customer_state, COUNT(*) AS delivered_orders,
  AVG((epoch(o.order_approved_ts_utc) - epoch(o.order_purchase_ts_utc)) / 3600.0) AS approval_hours,
  AVG((epoch(o.order_delivered_carrier_ts_utc) - epoch(o.order_approved_ts_utc)) / 3600.0) AS handover_hours,
  AVG((epoch(o.order_delivered_customer_ts_utc) - epoch(o.order_delivered_carrier_ts_utc)) / 3600.0) AS transit_hours
FROM stg_orders o
JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'
GROUP BY c.customer_state
