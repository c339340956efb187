-- uses:
SELECT
  order_id,
  CAST(order_item_id AS BIGINT) AS order_item_id,
  product_id,
  seller_id,
  shipping_limit_date,
  CAST(price AS DOUBLE) AS price,
  CAST(freight_value AS DOUBLE) AS freight_value
FROM order_items
WHERE price > 0 AND freight_value > 0 AND freight_value <= price
  AND NOT isnan(price) AND NOT isnan(freight_value)
