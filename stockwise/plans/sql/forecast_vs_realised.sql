-- with: fc_offsets
WITH r AS (
  SELECT country, customer_id, product_id, fiscal_date, max(volume) AS realised
  FROM fc_offsets WHERE diff IN (-2, -1) GROUP BY ALL
),
rl AS (SELECT country, customer_id, fiscal_date, CAST(sum(CAST(realised AS DECIMAL(28,6))) AS DOUBLE) AS realised FROM r GROUP BY ALL),
fl AS (
  SELECT country, customer_id, fiscal_date, coalesce(CAST(sum(CAST(volume AS DECIMAL(28,6))) AS DOUBLE), 0) AS forecast
  FROM fc_offsets WHERE diff = 1 GROUP BY ALL
)
SELECT rl.country, rl.customer_id, CAST(NULL AS VARCHAR) AS product_id, rl.fiscal_date,
       CAST(rl.realised AS DOUBLE) AS realised, CAST(fl.forecast AS DOUBLE) AS forecast
FROM rl JOIN fl USING (country, customer_id, fiscal_date)
WHERE rl.realised > 0
