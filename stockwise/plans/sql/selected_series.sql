-- with: fc_metrics
WITH one AS (
  SELECT mape, min((customer_id, product_id, country)) AS k FROM fc_metrics
  WHERE mape IS NOT NULL GROUP BY mape
),
top AS (SELECT k[3] AS country, k[1] AS customer_id, k[2] AS product_id, mape
        FROM one ORDER BY mape DESC LIMIT 6)
SELECT p.country, p.customer_id, p.product_id, p.fiscal_date, p.realised, p.forecast, t.mape,
       p.country || '  -  ' || array_to_string(coalesce(string_split(p.product_id, '_')[3:], []), ' ') AS label
FROM fc_pairs p JOIN top t USING (country, customer_id, product_id)
