-- with: sv
plan AS (
  SELECT scenario, iteration, site, customer_id, affiliate_type, product_id, period,
         CAST(round(max(value)) AS BIGINT) AS qty
  FROM sv WHERE var = 'x' AND period BETWEEN 46 AND 52 GROUP BY ALL
),
run_sites AS (SELECT DISTINCT scenario, iteration, site FROM plan)
