-- uses:
WITH r AS (
  SELECT CAST(review_score AS BIGINT) AS review_score, review_comment_message,
    (epoch(strptime(NULLIF(review_answer_timestamp, ''), '%Y-%m-%d %H:%M:%S'))
      - epoch(strptime(NULLIF(review_creation_date, ''), '%Y-%m-%d %H:%M:%S'))) / 3600.0 AS h
  FROM order_reviews
)
SELECT review_score, COUNT(*) AS reviews,
  COUNT(*) FILTER (WHERE regexp_matches(review_comment_message, '[^ \t\n\r\f\v]')) AS with_message,
  AVG(h) AS avg_answer_hours,
  COUNT(*) FILTER (WHERE h > 720) AS late_answers
FROM r
GROUP BY review_score
