-- with: sv, uprices
totals AS (
  SELECT r.scenario, r.iteration,
         coalesce(t.s_total, 0) AS s_total, coalesce(t.backlog_total, 0) AS backlog_total,
         coalesce(t.s_total, 0) - coalesce(t.backlog_total, 0) AS service,
         coalesce(t.revenue, 0) AS revenue
  FROM (SELECT DISTINCT scenario, iteration FROM solver_values) r
  LEFT JOIN (
    SELECT scenario, iteration,
           sum(CASE WHEN var = 's' THEN CAST(value AS DECIMAL(23,9)) END) AS s_total,
           sum(CASE WHEN var = 'sl' THEN CAST(value AS DECIMAL(23,9)) END) AS backlog_total,
           sum(CASE WHEN var = 'x' THEN CAST(value AS DECIMAL(23,9)) * CAST(p.price AS DECIMAL(14,6)) END) AS revenue
    FROM sv LEFT JOIN first_price p USING (customer_id, product_id)
    WHERE var IN ('s', 'sl', 'x') GROUP BY ALL
  ) t USING (scenario, iteration)
)
