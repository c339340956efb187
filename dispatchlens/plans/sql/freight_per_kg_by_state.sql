-- uses: stg_orders, stg_order_items
WITH w AS (
  SELECT DISTINCT ON (product_id) product_id, CAST(product_weight_g AS DOUBLE) / 1000.0 AS kg FROM products
),
ids AS (SELECT DISTINCT ON (order_id) order_id, customer_id FROM stg_orders),
j AS (
  SELECT c.customer_state, i.freight_value, w.kg
  FROM stg_order_items i
  JOIN w ON i.product_id = w.product_id
  JOIN ids ON i.order_id = ids.order_id
  JOIN customers c ON ids.customer_id = c.customer_id
)
SELECT customer_state, COUNT(*) AS item_rows,
  COUNT(*) FILTER (WHERE kg > 0) AS weighed_item_rows,
  SUM(freight_value) AS total_freight,
  SUM(kg) FILTER (WHERE kg > 0) AS total_weight_kg,
  CASE WHEN SUM(kg) FILTER (WHERE kg > 0) > 0
    THEN SUM(freight_value) FILTER (WHERE kg > 0) / SUM(kg) FILTER (WHERE kg > 0) END AS freight_per_kg
FROM j
GROUP BY customer_state
