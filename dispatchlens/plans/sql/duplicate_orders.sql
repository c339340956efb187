-- uses:
WITH v AS (
  SELECT order_id, COUNT(*) AS n
  FROM shop_orders
  GROUP BY order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
)
SELECT order_id, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) = 1 AS identical
FROM v
GROUP BY order_id
HAVING SUM(n) >= 2
