-- with: plan, ogrid
SELECT r.scenario, r.iteration, g.site, g.customer_id, g.affiliate_type, g.product_id, g.period,
       CAST(coalesce(p.qty, 0) AS BIGINT) AS qty, CAST(CASE WHEN coalesce(p.qty, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS setup,
       g.demand
FROM ogrid g CROSS JOIN (SELECT DISTINCT scenario, iteration FROM solver_values) r
LEFT JOIN plan p ON p.scenario = r.scenario AND p.iteration = r.iteration AND p.site = g.site
  AND p.customer_id = g.customer_id AND p.affiliate_type = g.affiliate_type
  AND p.product_id = g.product_id AND p.period = g.period
