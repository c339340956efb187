-- uses:
WITH ids AS (SELECT DISTINCT order_id FROM shop_orders),
p AS (SELECT order_id, SUM(payment_value) AS payment_total FROM order_payments GROUP BY order_id),
i AS (
  SELECT order_id,
    SUM(CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END
      + CASE WHEN freight_value IS NULL OR isnan(freight_value) THEN 0.0 ELSE freight_value END) AS items_total
  FROM order_items GROUP BY order_id
)
SELECT ids.order_id, p.payment_total, i.items_total,
  COALESCE(round(abs(p.payment_total - i.items_total), 6) <= 0.01, false) AS matched
FROM ids
LEFT JOIN p ON ids.order_id = p.order_id
LEFT JOIN i ON ids.order_id = i.order_id
