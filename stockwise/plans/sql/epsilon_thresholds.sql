-- with: totals
WITH anchor AS (
  SELECT scenario, CAST(service AS DECIMAL(28,9)) AS l,
         ceil(CAST(0.85 AS DECIMAL(10,4)) * CAST(service AS DECIMAL(28,9))) AS c
  FROM totals WHERE iteration = 1
)
SELECT scenario, CAST(k + 2 AS INTEGER) AS iteration,
       CAST(l - CAST(0.5 AS DECIMAL(10,4)) * k AS DOUBLE) AS threshold
FROM anchor, range(0, 100000) r(k)
WHERE l - CAST(0.5 AS DECIMAL(10,4)) * k > c
