-- with: front
WITH v AS (
  SELECT f.scenario, f.customer_id, f.fill AS x, r.optimal FROM front_fill f JOIN ranked r USING (scenario, iteration) WHERE f.fill IS NOT NULL
),
q AS (
  SELECT scenario, customer_id, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3, quantile_cont(x, 0.5) FILTER (optimal = 1) AS chosen_median
  FROM v GROUP BY ALL
)
SELECT scenario, customer_id, n, q1, median, q3, q3 - q1 AS iqr, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers, chosen_median
FROM q JOIN v USING (scenario, customer_id) GROUP BY ALL
