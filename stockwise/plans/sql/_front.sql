-- with: ranked, cells, ogrid
front_fill AS (
  SELECT m.scenario, m.iteration, m.customer_id, m.product_id, m.qty, coalesce(u.unmet, 0.0) AS unmet,
         CAST(coalesce(d.demand, 0) AS BIGINT) AS demand, m.qty / nullif(CAST(coalesce(d.demand, 0) AS DOUBLE), 0) AS fill
  FROM (SELECT c.scenario, c.iteration, c.customer_id, c.product_id, sum(c.qty) AS qty
        FROM cells c JOIN ranked r USING (scenario, iteration) WHERE r.pareto_class IN (0, 2) GROUP BY ALL) m
  LEFT JOIN (SELECT v.scenario, v.iteration, v.customer_id, v.product_id, sum(g.demand) AS demand
             FROM (SELECT DISTINCT scenario, iteration, site, customer_id, affiliate_type, product_id FROM cells) v
             JOIN ogrid g USING (site, customer_id, affiliate_type, product_id) GROUP BY ALL) d
    USING (scenario, iteration, customer_id, product_id)
  LEFT JOIN (SELECT scenario, iteration, customer_id, product_id, sum(value) AS unmet FROM sv WHERE var = 'd' GROUP BY ALL) u
    USING (scenario, iteration, customer_id, product_id)
)
