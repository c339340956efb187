-- uses:
WITH c AS (
  SELECT customer_id, customer_state,
    upper(regexp_replace(customer_state, '^\s+|\s+$', '', 'g')) AS fixed
  FROM customers
),
codes AS (
  SELECT unnest(['AC', 'AL', 'AP', 'AM', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MT', 'MS', 'MG', 'PA',
    'PB', 'PR', 'PE', 'PI', 'RJ', 'RN', 'RS', 'RO', 'RR', 'SC', 'SP', 'SE', 'TO']) AS code
)
SELECT customer_id, customer_state,
  CASE WHEN fixed IN (SELECT code FROM codes) THEN fixed END AS suggested_state
FROM c
WHERE customer_state IS NULL OR customer_state NOT IN (SELECT code FROM codes)
