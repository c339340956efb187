-- uses: stg_orders, qualifying_purchases
WITH bought AS (
  SELECT DISTINCT q.customer_unique_id AS person, o.order_id, o.order_status, o.order_purchase_ts_utc AS bought_at,
    o.order_estimated_delivery_ts_utc AS promised, o.order_delivered_customer_ts_utc AS arrived
  FROM qualifying_purchases q JOIN stg_orders o USING (order_id)
), firsts AS (
  SELECT * FROM bought QUALIFY row_number() OVER (PARTITION BY person ORDER BY bought_at, order_id) = 1
), judged AS (
  SELECT trunc((epoch(arrived) - epoch(promised)) / 86400) > 0 AS late,
    EXISTS (SELECT 1 FROM bought b WHERE b.person = f.person AND b.order_id <> f.order_id AND b.bought_at > f.arrived) AS came_back
  FROM firsts f WHERE order_status = 'delivered' AND arrived IS NOT NULL AND promised IS NOT NULL
)
SELECT late, count(*) AS persons, count(*) FILTER (WHERE came_back) AS returned, count(*) FILTER (WHERE came_back) / count(*) AS return_rate
FROM judged GROUP BY late
