-- uses: qualifying_purchases, stg_order_items
WITH t AS (
  SELECT order_id, SUM(price) AS p, SUM(freight_value) AS f FROM stg_order_items GROUP BY order_id
)
SELECT q.customer_unique_id, COUNT(*) AS orders,
  SUM(COALESCE(t.p, 0.0)) AS total_price, SUM(COALESCE(t.f, 0.0)) AS total_freight,
  MIN(q.order_purchase_ts_utc) AS first_purchase_ts_utc, MAX(q.order_purchase_ts_utc) AS last_purchase_ts_utc
FROM qualifying_purchases q
LEFT JOIN t ON q.order_id = t.order_id
GROUP BY q.customer_unique_id
