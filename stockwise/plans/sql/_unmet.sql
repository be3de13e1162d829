-- with: plan, ogrid, lanes
unmet AS (
  SELECT rs.scenario, rs.iteration, l.site, l.customer_id, l.product_id,
         CAST(greatest(coalesce(d.demand, 0) - coalesce(m.made, 0), 0) AS BIGINT) AS unmet
  FROM lanes l JOIN run_sites rs ON rs.site = l.site
  LEFT JOIN (SELECT site, customer_id, product_id, sum(demand) AS demand FROM ogrid
             WHERE affiliate_type = 1 GROUP BY ALL) d
    ON d.site = l.site AND d.customer_id = l.customer_id AND d.product_id = l.product_id
  LEFT JOIN (SELECT scenario, iteration, site, customer_id, product_id, sum(qty) AS made FROM plan
             WHERE affiliate_type = 1 GROUP BY ALL) m
    ON m.scenario = rs.scenario AND m.iteration = rs.iteration AND m.site = l.site
   AND m.customer_id = l.customer_id AND m.product_id = l.product_id
)
