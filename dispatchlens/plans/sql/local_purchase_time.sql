-- uses: stg_orders
SELECT order_id, order_purchase_ts_utc,
  (order_purchase_ts_utc AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS order_purchase_local
FROM stg_orders
