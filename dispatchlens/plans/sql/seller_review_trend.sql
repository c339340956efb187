-- uses: delivered_seller_orders
WITH r AS (
  SELECT order_id, AVG(CAST(review_score AS DOUBLE)) AS review_score FROM order_reviews GROUP BY order_id
)
SELECT d.seller_id, strftime(d.order_purchase_ts_utc, '%Y-%m') AS purchase_month, COUNT(*) AS pairs,
  AVG(r.review_score) AS avg_review_score,
  CASE WHEN COUNT(d.delay_days) > 0
    THEN COUNT(*) FILTER (WHERE d.delay_days > 0) / COUNT(d.delay_days) END AS late_share
FROM delivered_seller_orders d
LEFT JOIN r ON d.order_id = r.order_id
GROUP BY d.seller_id, purchase_month
