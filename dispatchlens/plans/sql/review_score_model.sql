-- uses: review_latency
WITH s AS (
  SELECT COUNT(*) AS n, COVAR_SAMP(latency_days, review_score) AS cov, VAR_SAMP(latency_days) AS varx,
    AVG(latency_days) AS mx, AVG(review_score) AS my, CORR(latency_days, review_score) AS r
  FROM review_latency
)
SELECT CAST(n AS BIGINT) AS rows,
  CASE WHEN n >= 2 AND varx > 0 THEN my - (cov / varx) * mx END AS intercept,
  CASE WHEN n >= 2 AND varx > 0 THEN cov / varx END AS slope,
  CASE WHEN n >= 2 AND varx > 0 THEN r * r END AS r_squared
FROM s
