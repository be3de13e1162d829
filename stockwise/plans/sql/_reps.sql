-- with: ranked
reps AS (
  SELECT scenario, role, CAST(iteration AS INTEGER) AS iteration FROM (
    SELECT scenario,
           min(iteration) FILTER (WHERE pareto_class <> 1 AND iteration > 1) AS "first",
           max(iteration) FILTER (WHERE pareto_class <> 1 AND iteration > 1) AS "last",
           max(iteration) FILTER (WHERE pareto_class <> 1 AND iteration > 1 AND optimal = 1) AS "optimal"
    FROM ranked GROUP BY scenario
  ) UNPIVOT INCLUDE NULLS (iteration FOR role IN ("first", "last", "optimal"))
)
