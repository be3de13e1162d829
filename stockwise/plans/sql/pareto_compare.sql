-- with: ranked
SELECT scenario, iteration, service, revenue, pareto_class = 2 AS chosen FROM ranked WHERE pareto_class IN (0, 2)
