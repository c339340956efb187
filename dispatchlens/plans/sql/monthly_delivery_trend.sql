-- uses: logistics_efficiency
SELECT strftime(order_purchase_ts_utc, '%Y-%m') AS purchase_month, COUNT(*) AS delivered_orders,
  AVG(delivery_days_actual) AS avg_delivery_days,
  CASE WHEN COUNT(latency_days) > 0
    THEN COUNT(*) FILTER (WHERE latency_days > 0) / COUNT(latency_days) END AS late_share,
  AVG(freight_ratio) AS avg_freight_ratio
FROM logistics_efficiency
GROUP BY purchase_month
