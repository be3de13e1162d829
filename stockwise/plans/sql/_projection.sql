-- with: arrivals, stock_pos, fgrid, lanes, horizon
proj_keys AS (
  SELECT DISTINCT rs.scenario, rs.iteration, l.customer_id, l.product_id
  FROM lanes l JOIN run_sites rs ON rs.site = l.site
),
proj_net AS (
  SELECT k.scenario, k.iteration, k.customer_id, k.product_id, h.period, s.safety_stock, f.forecast,
         s.opening_stock + sum(coalesce(a.arrivals, 0) - coalesce(f.forecast, 0)) OVER (
           PARTITION BY k.scenario, k.iteration, k.customer_id, k.product_id ORDER BY h.period
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS net
  FROM proj_keys k JOIN stock_pos s ON s.customer_id = k.customer_id AND s.product_id = k.product_id
  CROSS JOIN horizon h
  LEFT JOIN fgrid f ON f.customer_id = k.customer_id AND f.product_id = k.product_id AND f.period = h.period
  LEFT JOIN arrivals a ON a.scenario = k.scenario AND a.iteration = k.iteration
        AND a.customer_id = k.customer_id AND a.product_id = k.product_id AND a.period = h.period
),
projection AS (
  SELECT scenario, iteration, customer_id, product_id, period,
         CAST(greatest(net, 0) AS BIGINT) AS on_hand, CAST(greatest(-net, 0) AS BIGINT) AS backlog,
         CAST(CASE WHEN greatest(net, 0) < safety_stock THEN 1 ELSE 0 END AS INTEGER) AS below_safety,
         CASE WHEN safety_stock IS NULL THEN NULL WHEN safety_stock = 0 THEN 1.0
              ELSE least(1.0, greatest(net, 0) / safety_stock) END AS stock_service,
         CASE WHEN period < 50 AND forecast <> 0 THEN greatest(-net, 0) / forecast ELSE 0.0 END AS backlog_ratio
  FROM proj_net
)
