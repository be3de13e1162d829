-- with: fc_metrics
WITH one AS (
  SELECT mape, min((customer_id, product_id, country)) AS k FROM fc_metrics
  WHERE mape IS NOT NULL GROUP BY mape
)
SELECT CAST(row_number() OVER (ORDER BY mape DESC) AS INTEGER) AS rank,
       k[3] AS country, k[1] AS customer_id, k[2] AS product_id, mape
FROM one ORDER BY mape DESC LIMIT 6
