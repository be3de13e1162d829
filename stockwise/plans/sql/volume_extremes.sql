-- with: fc_metrics
WITH one AS (
  SELECT total, min((customer_id, product_id, country)) AS k FROM fc_metrics
  WHERE total IS NOT NULL GROUP BY total
),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY total DESC) AS INTEGER) AS rank,
         k[3] AS country, k[1] AS customer_id, k[2] AS product_id, total
  FROM one ORDER BY total DESC LIMIT 6
)
SELECT t.rank, t.country, t.customer_id, t.product_id, t.total, m.mape, m.bias, m.mae, m.r2
FROM top t LEFT JOIN fc_metrics m USING (country, customer_id, product_id)
