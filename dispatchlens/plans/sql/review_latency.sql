-- uses: review_vs_latency
SELECT order_id, review_score, latency_days
FROM review_vs_latency
WHERE review_score IS NOT NULL
