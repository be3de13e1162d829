-- with: horizon
scap AS (
  SELECT s.site, h.period,
         CAST(coalesce(l.capacity, 0) AS BIGINT) AS capacity,
         CAST(coalesce(l.changeover, 0) AS DOUBLE) AS changeover,
         CAST(coalesce(l.min_batch, 0) AS BIGINT) AS min_batch,
         CAST(coalesce(l.line_speed, 0) AS DOUBLE) AS line_speed,
         CAST(coalesce(l.changeover, 0) AS DOUBLE) * CAST(coalesce(l.line_speed, 0) AS DOUBLE) AS setup_loss
  FROM (SELECT DISTINCT site FROM product_variants) s CROSS JOIN horizon h
  LEFT JOIN (SELECT site, period, sum(capacity) AS capacity, sum(changeover) AS changeover,
                    sum(min_batch) AS min_batch, sum(line_speed) AS line_speed
             FROM line_capacity WHERE period BETWEEN 46 AND 52 GROUP BY ALL) l
    ON l.site = s.site AND l.period = h.period
)
