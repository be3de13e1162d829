-- with: fc_pairs
fc_metrics AS (
  SELECT country, customer_id, product_id, count(*) AS n,
         round_even(100.0 * avg(abs((realised - forecast) / realised)) * 100.0, 0) / 100.0 AS mape,
         round_even(CAST(sum(CAST(forecast AS DECIMAL(28,6)) - CAST(realised AS DECIMAL(28,6))) AS DOUBLE) / count(*) * 100.0, 0) / 100.0 AS bias,
         round_even(CAST(sum(abs(CAST(realised AS DECIMAL(28,6)) - CAST(forecast AS DECIMAL(28,6)))) AS DOUBLE) / count(*) * 100.0, 0) / 100.0 AS mae,
         round_even(CASE WHEN count(*) < 2 THEN NULL
              WHEN var_pop(realised) * count(realised) = 0
                THEN CASE WHEN sum((realised - forecast) * (realised - forecast)) = 0 THEN 1.0 ELSE 0.0 END
              ELSE 1.0 - sum((realised - forecast) * (realised - forecast)) / (var_pop(realised) * count(realised))
         END * 100.0, 0) / 100.0 AS r2,
         CAST(sum(CAST(realised AS DECIMAL(28,6))) AS DOUBLE) / count(realised) AS mean_realised,
         CAST(sum(CAST(forecast AS DECIMAL(28,6))) AS DOUBLE) / count(forecast) AS mean_forecast,
         CAST(sum(CAST(realised AS DECIMAL(28,6))) AS DOUBLE) AS total
  FROM fc_pairs GROUP BY ALL
)
