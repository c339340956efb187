WITH each AS (
  SELECT DISTINCT order_id, change_sequential AS n, order_status, epoch(strptime(nullif(changed_at, ''), '%Y-%m-%d %H:%M:%S')) AS at
  FROM order_status_changes
), pairs AS (
  SELECT a.order_id, a.order_status AS source_status, b.order_status AS target_status, b.at - a.at AS seconds
  FROM each a JOIN each b ON a.order_id = b.order_id
    AND b.n = (SELECT min(c.n) FROM each c WHERE c.order_id = a.order_id AND c.n > a.n)
)
SELECT source_status, target_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
  count(DISTINCT order_id) / (SELECT count(DISTINCT e.order_id) FROM each e WHERE e.order_status = source_status) AS share,
  avg(seconds) / 3600 AS avg_hours
FROM pairs
GROUP BY source_status, target_status
