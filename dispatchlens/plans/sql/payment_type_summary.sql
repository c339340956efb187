-- uses:
SELECT payment_type, COUNT(*) AS payments, COUNT(DISTINCT order_id) AS orders,
  SUM(payment_value) AS total_value, AVG(payment_value) AS avg_value,
  AVG(CAST(payment_installments AS DOUBLE)) AS avg_installments
FROM order_payments
GROUP BY payment_type
