-- uses: customer_retention
SELECT strftime(first_purchase_ts_utc, '%Y-%m') AS cohort_month, COUNT(*) AS persons,
  COUNT(*) FILTER (WHERE has_second_purchase) AS repeaters,
  COUNT(*) FILTER (WHERE has_second_purchase) / COUNT(*) AS repeat_rate,
  COUNT(*) FILTER (WHERE days_to_second_purchase <= 90) AS within_90_days,
  AVG(days_to_second_purchase) AS avg_days_to_second
FROM customer_retention
GROUP BY cohort_month
