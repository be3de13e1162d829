-- with: totals
dom AS (
  SELECT a.*,
    CASE WHEN EXISTS (SELECT 1 FROM totals b WHERE b.scenario = a.scenario
                        AND b.service >= a.service AND b.revenue >= a.revenue
                        AND (b.service > a.service OR b.revenue > a.revenue)) THEN 1
         WHEN EXISTS (SELECT 1 FROM totals b WHERE b.scenario = a.scenario
                        AND b.service = a.service AND b.revenue = a.revenue
                        AND (CASE WHEN b.iteration = 1 THEN 1 ELSE 0 END, b.iteration)
                          < (CASE WHEN a.iteration = 1 THEN 1 ELSE 0 END, a.iteration)) THEN 1
         ELSE 0 END AS dominated
  FROM totals a
),
bounds AS (
  SELECT scenario, max(service) AS hi_s, min(service) FILTER (WHERE dominated = 0) AS lo_s,
         max(revenue) AS hi_r, min(revenue) FILTER (WHERE dominated = 0) AS lo_r
  FROM dom GROUP BY scenario
),
scored AS (
  SELECT d.*,
    CASE WHEN d.dominated = 1 THEN 1.0 ELSE
      (CASE WHEN CAST(abs(d.service - b.hi_s) AS DOUBLE) + CAST(abs(d.service - b.lo_s) AS DOUBLE) = 0 THEN 0.0
            ELSE CAST(abs(d.service - b.hi_s) AS DOUBLE)
                 / (CAST(abs(d.service - b.hi_s) AS DOUBLE) + CAST(abs(d.service - b.lo_s) AS DOUBLE)) END)
    + (CASE WHEN CAST(abs(d.revenue - b.hi_r) AS DOUBLE) + CAST(abs(d.revenue - b.lo_r) AS DOUBLE) = 0 THEN 0.0
            ELSE CAST(abs(d.revenue - b.hi_r) AS DOUBLE)
                 / (CAST(abs(d.revenue - b.hi_r) AS DOUBLE) + CAST(abs(d.revenue - b.lo_r) AS DOUBLE)) END)
    END AS distance
  FROM dom d JOIN bounds b USING (scenario)
),
best AS (
  SELECT scenario, arg_min(iteration, (distance, iteration)) AS best_iteration
  FROM scored WHERE dominated = 0 GROUP BY scenario
),
ranked AS (
  SELECT s.scenario, s.iteration, CAST(s.s_total AS DOUBLE) AS s_total,
         CAST(s.backlog_total AS DOUBLE) AS backlog_total, CAST(s.service AS DOUBLE) AS service,
         CAST(s.revenue AS DOUBLE) AS revenue, s.distance,
         CAST(CASE WHEN s.iteration = b.best_iteration THEN 2 WHEN s.dominated = 0 THEN 0 ELSE 1 END AS INTEGER) AS pareto_class,
         CAST(CASE WHEN s.iteration = b.best_iteration THEN 1 ELSE 0 END AS INTEGER) AS optimal
  FROM scored s LEFT JOIN best b USING (scenario)
)
