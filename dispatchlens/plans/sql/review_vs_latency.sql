-- uses: logistics_efficiency
WITH o AS (
  SELECT DISTINCT order_id, latency_days
  FROM logistics_efficiency
  WHERE latency_days IS NOT NULL
),
r AS (
  SELECT order_id, AVG(CAST(review_score AS DOUBLE)) AS review_score
  FROM order_reviews
  GROUP BY order_id
)
SELECT o.order_id, r.review_score, o.latency_days
FROM o LEFT JOIN r ON o.order_id = r.order_id
