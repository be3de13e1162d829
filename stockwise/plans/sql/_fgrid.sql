-- with: horizon
fgrid AS (
  SELECT sv.customer_id, sv.product_id, h.period, CAST(coalesce(f.forecast, 0) AS BIGINT) AS forecast
  FROM (SELECT DISTINCT customer_id, product_id FROM product_variants WHERE affiliate_type = 1) sv
  CROSS JOIN horizon h
  LEFT JOIN (SELECT customer_id, product_id, period, sum(volume) AS forecast FROM forecast
             WHERE period BETWEEN 46 AND 52 GROUP BY ALL) f
    ON f.customer_id = sv.customer_id AND f.product_id = sv.product_id AND f.period = h.period
)
