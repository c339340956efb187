-- uses:
WITH names AS (
  SELECT customer_city AS raw_city FROM customers
  UNION ALL SELECT seller_city FROM sellers
  UNION ALL SELECT geolocation_city FROM geolocation
)
SELECT raw_city,
  regexp_replace(regexp_replace(lower(strip_accents(raw_city)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS normalized_city,
  COUNT(*) AS rows
FROM names
GROUP BY raw_city
