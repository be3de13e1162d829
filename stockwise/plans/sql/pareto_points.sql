-- with: ranked
SELECT scenario, iteration, service, revenue,
       CASE pareto_class WHEN 2 THEN 'chosen' WHEN 0 THEN 'front' ELSE 'dominated' END AS label
FROM ranked
