SELECT DISTINCT dimension, value FROM (
  SELECT 'region' AS dimension, region AS value FROM customer_countries
  UNION ALL SELECT 'country', country FROM customer_countries
) WHERE value IS NOT NULL
