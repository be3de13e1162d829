-- with: cells, ogrid, scap
lane_fill AS (
  SELECT m.*, d.demand, m.qty / nullif(CAST(d.demand AS DOUBLE), 0) AS fill FROM (
    SELECT scenario, iteration, site, customer_id, affiliate_type, product_id, sum(qty) AS qty
    FROM cells GROUP BY ALL) m
  LEFT JOIN (SELECT site, customer_id, affiliate_type, product_id, sum(demand) AS demand FROM ogrid GROUP BY ALL) d
    USING (site, customer_id, affiliate_type, product_id)
),
run_cap AS (
  SELECT r.scenario, r.iteration, c.period, CAST(sum(c.capacity) AS BIGINT) AS capacity
  FROM (SELECT DISTINCT scenario, iteration, site FROM cells) r JOIN scap c USING (site)
  GROUP BY ALL
)
