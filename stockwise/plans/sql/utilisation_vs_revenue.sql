-- with: cells, scap, ogrid, fill, totals
WITH u AS (
  SELECT m.scenario, m.iteration, m.qty / nullif(CAST(c.capacity AS DOUBLE), 0) AS utilisation
  FROM (SELECT scenario, iteration, period, sum(qty) AS qty FROM cells WHERE iteration > 1 GROUP BY ALL) m
  LEFT JOIN run_cap c USING (scenario, iteration, period)
)
SELECT u.scenario, u.iteration, avg(u.utilisation) AS mean_utilisation,
       CAST(max(t.revenue) AS DOUBLE) AS revenue, CAST(max(t.s_total) AS DOUBLE) AS s_total
FROM u LEFT JOIN totals t USING (scenario, iteration) GROUP BY u.scenario, u.iteration
