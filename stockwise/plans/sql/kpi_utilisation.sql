-- with: reps, cells, scap, ogrid, fill
WITH sel AS (SELECT * FROM cells WHERE (scenario, iteration) IN (SELECT (scenario, iteration) FROM reps WHERE iteration IS NOT NULL)),
cap AS (
  SELECT r.scenario, r.iteration, c.period, sum(c.capacity) AS capacity
  FROM (SELECT DISTINCT scenario, iteration, site FROM sel) r JOIN scap c USING (site) GROUP BY ALL
),
u AS (
  SELECT c.scenario, c.iteration, coalesce(m.qty, 0.0) / nullif(CAST(c.capacity AS DOUBLE), 0) AS u
  FROM cap c LEFT JOIN (SELECT scenario, iteration, period, sum(qty) AS qty FROM sel GROUP BY ALL) m
    USING (scenario, iteration, period)
  WHERE c.period < 50
)
SELECT r.scenario, r.role, r.iteration, round_even(avg(u.u) * 100000.0, 0) / 100000.0 AS utilisation
FROM reps r LEFT JOIN u USING (scenario, iteration) WHERE r.iteration IS NOT NULL
GROUP BY r.scenario, r.role, r.iteration
