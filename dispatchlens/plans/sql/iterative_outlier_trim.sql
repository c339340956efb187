-- uses: stg_orders
WITH RECURSIVE v AS (
  SELECT d FROM (
    SELECT CAST(trunc((epoch(order_delivered_customer_ts_utc) - epoch(order_purchase_ts_utc)) / 86400) AS DOUBLE) AS d
    FROM stg_orders
    WHERE order_status = 'delivered'
  ) AS days
  WHERE d IS NOT NULL
),
passes(iteration, lim, skip) AS (
  SELECT 1, CAST('infinity' AS DOUBLE), false
  UNION ALL
  SELECT p.iteration + 1, LEAST(p.lim, s.cut), s.cut IS NULL OR s.removed = 0
  FROM passes p, LATERAL (
    SELECT x.cut, (SELECT COUNT(*) FROM v WHERE v.d <= p.lim AND v.d > x.cut) AS removed
    FROM (SELECT AVG(d) + 3 * STDDEV_SAMP(d) AS cut FROM v WHERE v.d <= p.lim) AS x
  ) AS s
  WHERE NOT p.skip
),
stats AS (
  SELECT p.iteration, p.lim, COUNT(v.d) AS n, AVG(v.d) AS mu, STDDEV_SAMP(v.d) AS sd
  FROM passes p JOIN v ON v.d <= p.lim
  WHERE NOT p.skip
  GROUP BY p.iteration, p.lim
)
SELECT CAST(iteration AS BIGINT) AS iteration, n AS rows_in, mu AS mean_days, sd AS stddev_days,
  mu + 3 * sd AS cutoff_days,
  (SELECT COUNT(*) FROM v WHERE v.d <= s.lim AND v.d > s.mu + 3 * s.sd) AS rows_removed
FROM stats s
