-- uses: review_latency
WITH s AS (
  SELECT COUNT(*) AS n, CORR(latency_days, review_score) AS r, VAR_SAMP(latency_days) AS vx,
    VAR_SAMP(review_score) AS vy, AVG(latency_days) AS mx, AVG(review_score) AS my
  FROM review_latency
)
SELECT CAST(n AS BIGINT) AS pairs,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r END AS correlation,
  mx AS mean_latency_days, my AS mean_review_score
FROM s
