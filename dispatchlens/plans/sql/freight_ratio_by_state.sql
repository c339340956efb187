-- uses: logistics_efficiency
SELECT c.customer_state, COUNT(*) AS orders, COUNT(l.freight_ratio) AS priced_orders,
  AVG(l.freight_ratio) AS avg_freight_ratio, SUM(l.freight_total) AS total_freight
FROM logistics_efficiency l
JOIN customers c ON l.customer_id = c.customer_id
GROUP BY c.customer_state
