-- with: ranked
SELECT scenario, iteration, service, revenue, pareto_class, optimal FROM ranked
