WITH each AS (
  SELECT order_id, order_status, change_sequential AS n, CAST(left(changed_at, 10) AS DATE) AS day
  FROM order_status_changes WHERE changed_at <> ''
), days AS (
  SELECT CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM each
), standing AS (
  SELECT d.day, e.order_id, arg_max(e.order_status, e.n) AS order_status
  FROM days d JOIN each e ON e.day <= d.day
  GROUP BY d.day, e.order_id
)
SELECT day, order_status, count(*) AS orders FROM standing GROUP BY day, order_status
