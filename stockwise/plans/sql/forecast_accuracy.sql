-- with: fc_offsets
WITH r AS (
  SELECT country, customer_id, product_id, fiscal_date, max(volume) AS realised
  FROM fc_offsets WHERE diff IN (-2, -1) GROUP BY ALL
),
rl AS (SELECT country, customer_id, fiscal_date, CAST(sum(CAST(realised AS DECIMAL(28,6))) AS DOUBLE) AS realised FROM r GROUP BY ALL),
fl AS (
  SELECT country, customer_id, fiscal_date, coalesce(CAST(sum(CAST(volume AS DECIMAL(28,6))) AS DOUBLE), 0) AS forecast
  FROM fc_offsets WHERE diff = 1 GROUP BY ALL
),
p AS (
  SELECT rl.country, rl.customer_id, CAST(rl.realised AS DOUBLE) AS realised,
         CAST(fl.forecast AS DOUBLE) AS forecast
  FROM rl JOIN fl USING (country, customer_id, fiscal_date) WHERE rl.realised > 0
)
SELECT country, customer_id, CAST(NULL AS VARCHAR) AS product_id, count(*) AS n,
       round_even(100.0 * avg(abs((realised - forecast) / realised)) * 100.0, 0) / 100.0 AS mape,
       round_even(CAST(sum(CAST(forecast AS DECIMAL(28,6)) - CAST(realised AS DECIMAL(28,6))) AS DOUBLE) / count(*) * 100.0, 0) / 100.0 AS bias,
       round_even(CAST(sum(abs(CAST(realised AS DECIMAL(28,6)) - CAST(forecast AS DECIMAL(28,6)))) AS DOUBLE) / count(*) * 100.0, 0) / 100.0 AS mae,
       round_even(CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(realised) * count(realised) = 0
              THEN CASE WHEN sum((realised - forecast) * (realised - forecast)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1.0 - sum((realised - forecast) * (realised - forecast)) / (var_pop(realised) * count(realised))
       END * 100.0, 0) / 100.0 AS r2
FROM p GROUP BY ALL
