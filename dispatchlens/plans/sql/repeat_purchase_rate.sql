-- uses: customer_retention
WITH c AS (
  SELECT COUNT(*) AS persons,
    COUNT(*) FILTER (WHERE has_second_purchase) AS repeaters,
    AVG(days_to_second_purchase) AS avg_days_to_second,
    COUNT(*) FILTER (WHERE days_to_second_purchase = 0 AND first_purchase_ts_utc = second_purchase_ts_utc) AS same_instant_repeats
  FROM customer_retention
)
SELECT persons, repeaters, CASE WHEN persons > 0 THEN repeaters / persons END AS repeat_rate,
  avg_days_to_second, same_instant_repeats
FROM c
