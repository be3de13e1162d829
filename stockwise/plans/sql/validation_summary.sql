-- with: checks
WITH counts AS (
  SELECT scenario, 'setup' AS check_name, count(*) AS n FROM wide WHERE qty <= 0 AND setup > 0.1 GROUP BY ALL
  UNION ALL
  SELECT w.scenario, 'safety_stock', count(*) FROM wide w LEFT JOIN stock_pos s USING (customer_id, product_id)
  WHERE s.safety_stock > w.on_hand + 0.1 AND w.stock_service = 1 GROUP BY ALL
  UNION ALL
  SELECT scenario, 'stock_backlog', count(*) FROM wide WHERE on_hand > 0.1 AND backlog > 0.1 GROUP BY ALL
  UNION ALL SELECT scenario, 'capacity', count(*) FROM chk_capacity GROUP BY ALL
  UNION ALL SELECT scenario, 'demand', count(*) FROM chk_demand GROUP BY ALL
  UNION ALL SELECT scenario, 'plan_rules', count(*) FROM chk_rules GROUP BY ALL
)
SELECT s.scenario, c.check_name, CAST(coalesce(n.n, 0) AS BIGINT) AS violations
FROM (SELECT DISTINCT scenario FROM solver_values) s
CROSS JOIN (VALUES ('setup'), ('safety_stock'), ('stock_backlog'), ('capacity'), ('demand'), ('plan_rules')) c(check_name)
LEFT JOIN counts n ON n.scenario = s.scenario AND n.check_name = c.check_name
