-- uses: stg_orders, logistics_efficiency
WITH b AS (
  SELECT CAST(trunc((epoch(order_delivered_customer_ts_utc) - epoch(order_purchase_ts_utc)) / 86400) AS DOUBLE) AS d
  FROM stg_orders
  WHERE order_status = 'delivered'
    AND order_purchase_ts_utc IS NOT NULL AND order_delivered_customer_ts_utc IS NOT NULL
),
s AS (SELECT AVG(d) AS mu, STDDEV_SAMP(d) AS sigma FROM b),
c AS (
  SELECT CAST(COUNT(*) FILTER (WHERE l.delivery_days_actual > s.mu + 3 * s.sigma) AS BIGINT) AS v
  FROM logistics_efficiency l CROSS JOIN s
)
SELECT 'mart.logistics_efficiency' AS table_name, 'delivery_time outliers (3 sigma) must be absent' AS check_name,
  CAST(NULL AS VARCHAR) AS column_name, v AS violations, v = 0 AS passed
FROM c
