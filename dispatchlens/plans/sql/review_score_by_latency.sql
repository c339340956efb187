-- uses: review_latency
SELECT latency_days, COUNT(*) AS orders, AVG(review_score) AS avg_review_score,
  AVG(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) AS share_low
FROM review_latency
GROUP BY latency_days
