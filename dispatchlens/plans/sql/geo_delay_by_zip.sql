-- uses: delivered_with_customer
WITH z AS (
  SELECT customer_zip_code_prefix, COUNT(*) AS delivered_orders, AVG(delay_days) AS avg_delay_days
  FROM delivered_with_customer GROUP BY customer_zip_code_prefix
),
g AS (
  SELECT geolocation_zip_code_prefix, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng
  FROM geolocation GROUP BY geolocation_zip_code_prefix
)
SELECT z.customer_zip_code_prefix, z.delivered_orders, z.avg_delay_days, g.lat AS avg_lat, g.lng AS avg_lng
FROM z LEFT JOIN g ON z.customer_zip_code_prefix IS NOT DISTINCT FROM g.geolocation_zip_code_prefix
