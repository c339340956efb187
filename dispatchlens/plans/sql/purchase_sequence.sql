-- uses: qualifying_purchases
SELECT customer_unique_id,
  ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_ts_utc, order_id) AS purchase_number,
  order_id, order_purchase_ts_utc
FROM qualifying_purchases
