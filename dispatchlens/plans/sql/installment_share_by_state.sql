-- uses:
WITH p AS (
  SELECT order_id, SUM(payment_value) AS paid, MAX(payment_installments) AS inst
  FROM order_payments GROUP BY order_id
),
ids AS (SELECT DISTINCT ON (order_id) order_id, customer_id FROM shop_orders)
SELECT c.customer_state, COUNT(*) AS paid_orders,
  COUNT(*) FILTER (WHERE p.inst > 1) AS installment_orders,
  COUNT(*) FILTER (WHERE p.inst > 1) / COUNT(*) AS installment_share,
  AVG(p.paid) AS avg_paid_total
FROM ids
JOIN p ON ids.order_id = p.order_id
JOIN customers c ON ids.customer_id = c.customer_id
GROUP BY c.customer_state
