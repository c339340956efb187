-- uses:
WITH r AS (
  SELECT order_id, CAST(order_item_id AS BIGINT) AS order_item_id, product_id, seller_id,
    shipping_limit_date, CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value,
    CASE
      WHEN price IS NULL OR isnan(price) THEN 'price_missing'
      WHEN freight_value IS NULL OR isnan(freight_value) THEN 'freight_missing'
      WHEN price <= 0 THEN 'price_not_positive'
      WHEN freight_value <= 0 THEN 'freight_not_positive'
      WHEN freight_value > price THEN 'freight_above_price'
    END AS reason
  FROM order_items
)
SELECT * FROM r WHERE reason IS NOT NULL
