-- with: cells, scap, ogrid, fill
SELECT m.scenario, m.iteration, m.period, m.qty / nullif(CAST(c.capacity AS DOUBLE), 0) AS utilisation
FROM (SELECT scenario, iteration, period, sum(qty) AS qty FROM cells WHERE iteration > 1 GROUP BY ALL) m
LEFT JOIN run_cap c USING (scenario, iteration, period)
