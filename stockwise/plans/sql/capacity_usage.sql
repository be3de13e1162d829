-- with: plan, scap
SELECT rs.scenario, rs.iteration, c.site, c.period, c.capacity,
       CAST(coalesce(u.qty, 0) AS DOUBLE) + coalesce(u.lots, 0) * c.setup_loss AS used,
       c.capacity - (CAST(coalesce(u.qty, 0) AS DOUBLE) + coalesce(u.lots, 0) * c.setup_loss) AS slack
FROM run_sites rs JOIN scap c ON c.site = rs.site
LEFT JOIN (SELECT scenario, iteration, site, period, sum(qty) AS qty, count(*) FILTER (WHERE qty > 0) AS lots
           FROM plan GROUP BY ALL) u
  ON u.scenario = rs.scenario AND u.iteration = rs.iteration AND u.site = c.site AND u.period = c.period
