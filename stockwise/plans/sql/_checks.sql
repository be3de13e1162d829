-- with: wide, scap, ogrid, fgrid, stock_pos
chk_capacity AS (
  SELECT * FROM (
    SELECT w.scenario, w.iteration, w.site, w.period,
           coalesce(sum(w.qty), 0) + coalesce(sum(w.setup * c.setup_loss), 0) AS used,
           CAST(coalesce(max(c.capacity), 0) AS BIGINT) AS capacity
    FROM wide w LEFT JOIN scap c USING (site, period) GROUP BY ALL
  ) WHERE used > capacity + 0.1
),
chk_demand AS (
  SELECT * FROM (
    SELECT w.scenario, w.iteration, w.site, w.customer_id, w.affiliate_type, w.product_id,
           sum(w.qty) AS produced, coalesce(sum(w.unmet), 0) AS unmet, max(d.demand) AS demand
    FROM wide w LEFT JOIN (SELECT site, customer_id, affiliate_type, product_id, CAST(sum(demand) AS BIGINT) AS demand
                           FROM ogrid GROUP BY ALL) d USING (site, customer_id, affiliate_type, product_id)
    GROUP BY ALL
  ) WHERE produced + unmet + 0.1 < demand
),
chk_rules AS (
  SELECT w.scenario, w.iteration, w.site, w.customer_id, w.affiliate_type, w.product_id, w.period, r.rule
  FROM wide w
  LEFT JOIN ogrid o USING (site, customer_id, affiliate_type, product_id, period)
  LEFT JOIN scap c USING (site, period)
  LEFT JOIN fgrid f USING (customer_id, product_id, period)
  JOIN (VALUES ('type0_exact'), ('min_batch'), ('setup_missing'), ('integral'), ('backlog_no_forecast')) r(rule)
    ON (r.rule = 'type0_exact' AND w.affiliate_type = 0 AND abs(w.qty - o.demand) > 0.1)
    OR (r.rule = 'min_batch' AND w.affiliate_type = 1 AND w.qty > 0.1 AND w.qty + 0.1 < c.min_batch * w.setup)
    OR (r.rule = 'setup_missing' AND w.qty > 0.1 AND w.setup < 0.9)
    OR (r.rule = 'integral' AND (w.qty < -0.1 OR abs(w.qty - round(w.qty)) > 0.1))
    OR (r.rule = 'backlog_no_forecast' AND w.backlog > 0.1 AND w.period < 50 AND f.forecast = 0)
)
