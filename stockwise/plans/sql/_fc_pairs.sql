-- with: fc_offsets
fc_realised AS (
  SELECT country, customer_id, product_id, fiscal_date, max(volume) AS realised
  FROM fc_offsets WHERE diff IN (-2, -1) GROUP BY ALL
),
fc_ahead AS (
  SELECT country, customer_id, product_id, fiscal_date, coalesce(CAST(sum(CAST(volume AS DECIMAL(28,6))) AS DOUBLE), 0) AS forecast
  FROM fc_offsets WHERE diff = 1 GROUP BY ALL
),
fc_pairs AS (
  SELECT r.country, r.customer_id, r.product_id, r.fiscal_date,
         CAST(r.realised AS DOUBLE) AS realised, CAST(a.forecast AS DOUBLE) AS forecast
  FROM fc_realised r JOIN fc_ahead a USING (country, customer_id, product_id, fiscal_date)
  WHERE r.realised > 0
)
