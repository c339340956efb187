-- uses: delivered_with_customer
SELECT
  CASE
    WHEN customer_state IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'north'
    WHEN customer_state IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'northeast'
    WHEN customer_state IN ('DF', 'GO', 'MS', 'MT') THEN 'center_west'
    WHEN customer_state IN ('ES', 'MG', 'RJ', 'SP') THEN 'southeast'
    WHEN customer_state IN ('PR', 'RS', 'SC') THEN 'south'
  END AS region,
  COUNT(*) AS delivered_orders,
  AVG(delay_days) AS avg_delay_days,
  AVG(CAST(trunc((epoch(order_delivered_customer_ts_utc) - epoch(order_purchase_ts_utc)) / 86400) AS DOUBLE)) AS avg_delivery_days
FROM delivered_with_customer
GROUP BY region
