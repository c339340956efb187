-- uses: geo_delivery_delay
SELECT customer_state, avg_delay_days, delivered_orders
FROM geo_delivery_delay
ORDER BY avg_delay_days DESC
