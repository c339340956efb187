-- uses: delivered_seller_orders
SELECT seller_id, strftime(order_purchase_ts_utc, '%Y-%m') AS purchase_month, COUNT(*) AS pairs,
  COUNT(*) FILTER (WHERE delay_days > 0) AS late_pairs,
  CASE WHEN COUNT(delay_days) > 0 THEN COUNT(*) FILTER (WHERE delay_days > 0) / COUNT(delay_days) END AS late_share
FROM delivered_seller_orders
GROUP BY seller_id, purchase_month
