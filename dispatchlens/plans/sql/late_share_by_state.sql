-- uses: delivered_with_customer
SELECT customer_state, COUNT(*) AS delivered_orders,
  COUNT(*) FILTER (WHERE delay_days > 0) AS late_orders,
  COUNT(*) FILTER (WHERE delay_days > 0) / COUNT(*) AS late_share
FROM delivered_with_customer
GROUP BY customer_state
