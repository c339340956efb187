-- uses: stg_orders
SELECT DISTINCT o.order_id, o.order_status, o.order_purchase_ts_utc, o.order_delivered_customer_ts_utc, o.order_estimated_delivery_ts_utc,
  c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
  (SELECT avg(g.geolocation_lat) FROM geolocation g WHERE g.geolocation_zip_code_prefix = c.customer_zip_code_prefix) AS customer_lat,
  (SELECT avg(g.geolocation_lng) FROM geolocation g WHERE g.geolocation_zip_code_prefix = c.customer_zip_code_prefix) AS customer_lng,
  (SELECT count(*) FROM order_reviews r WHERE r.order_id = o.order_id) AS reviews,
  (SELECT avg(r.review_score) FROM order_reviews r WHERE r.order_id = o.order_id) AS avg_review_score
FROM stg_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE c.customer_state IN ('AC', 'AL', 'AP', 'AM', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MT', 'MS', 'MG', 'PA',
  'PB', 'PR', 'PE', 'PI', 'RJ', 'RN', 'RS', 'RO', 'RR', 'SC', 'SP', 'SE', 'TO')
