-- with: ranked, cells, ogrid, scap, horizon
WITH opt AS (SELECT scenario, iteration FROM ranked WHERE optimal = 1),
sel AS (SELECT c.* FROM cells c JOIN opt USING (scenario, iteration)),
made AS (
  SELECT scenario, iteration, period, sum(qty) FILTER (WHERE affiliate_type = 0) AS t0,
         sum(qty) FILTER (WHERE affiliate_type = 1) AS t1
  FROM sel GROUP BY ALL
),
dem AS (
  SELECT v.scenario, v.iteration, g.period, sum(g.demand) AS demand
  FROM (SELECT DISTINCT scenario, iteration, site, customer_id, affiliate_type, product_id FROM sel) v
  JOIN ogrid g USING (site, customer_id, affiliate_type, product_id) GROUP BY ALL
),
cap AS (
  SELECT r.scenario, r.iteration, c.period, sum(c.capacity) AS capacity
  FROM (SELECT DISTINCT scenario, iteration, site FROM sel) r JOIN scap c USING (site) GROUP BY ALL
)
SELECT o.scenario, o.iteration, h.period, coalesce(m.t0, 0.0) AS type0_qty, coalesce(m.t1, 0.0) AS type1_qty,
       CAST(coalesce(d.demand, 0) AS BIGINT) AS demand, CAST(c.capacity AS BIGINT) AS capacity
FROM opt o CROSS JOIN horizon h
LEFT JOIN made m ON m.scenario = o.scenario AND m.iteration = o.iteration AND m.period = h.period
LEFT JOIN dem d ON d.scenario = o.scenario AND d.iteration = o.iteration AND d.period = h.period
LEFT JOIN cap c ON c.scenario = o.scenario AND c.iteration = o.iteration AND c.period = h.period
