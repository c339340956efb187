-- uses: delivered_seller_orders
SELECT
  CASE WHEN s.seller_state IS NOT NULL AND c.customer_state IS NOT NULL
    THEN s.seller_state = c.customer_state END AS same_state,
  COUNT(*) AS pairs,
  AVG(d.delivery_days) AS avg_delivery_days,
  AVG(d.delay_days) AS avg_delay_days
FROM delivered_seller_orders d
JOIN sellers s ON d.seller_id = s.seller_id
JOIN customers c ON d.customer_id = c.customer_id
GROUP BY same_state
