-- uses:
SELECT 'raw.order_reviews' AS table_name, 'review_score_range' AS check_name, 'review_score' AS column_name,
  v AS violations, v = 0 AS passed
FROM (
  SELECT CAST(COUNT(*) FILTER (WHERE review_score IS NULL OR review_score NOT IN (1, 2, 3, 4, 5)) AS BIGINT) AS v
  FROM order_reviews
) AS c
