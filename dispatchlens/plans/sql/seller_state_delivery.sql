-- uses: delivered_seller_orders
SELECT s.seller_state, COUNT(DISTINCT d.seller_id) AS sellers, COUNT(*) AS pairs,
  AVG(d.delivery_days) AS avg_delivery_days
FROM delivered_seller_orders d
JOIN sellers s ON d.seller_id = s.seller_id
GROUP BY s.seller_state
