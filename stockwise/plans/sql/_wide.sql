-- with: sv
wcells AS (
  SELECT scenario, iteration, site, customer_id, affiliate_type, product_id, period,
         max(CASE WHEN var = 'x' THEN value END) AS qty, max(CASE WHEN var = 'y' THEN value END) AS setup
  FROM sv WHERE var IN ('x', 'y') GROUP BY ALL HAVING max(CASE WHEN var = 'x' THEN value END) IS NOT NULL
),
wstock AS (
  SELECT scenario, iteration, customer_id, product_id, period,
         max(CASE WHEN var = 'v' THEN value END) AS on_hand, max(CASE WHEN var = 'q' THEN value END) AS backlog,
         max(CASE WHEN var = 's' THEN value END) AS stock_service,
         max(CASE WHEN var = 'sl' THEN value END) AS backlog_ratio,
         max(CASE WHEN var = 'z' THEN value END) AS below_safety
  FROM sv WHERE var IN ('v', 'q', 's', 'sl', 'z') GROUP BY ALL
),
wunmet AS (
  SELECT scenario, iteration, site, customer_id, product_id, max(value) AS unmet
  FROM sv WHERE var = 'd' GROUP BY ALL
),
wfirst AS (SELECT scenario, iteration, min(period) AS first_period FROM wcells GROUP BY ALL),
wide AS (
  SELECT c.scenario, c.iteration, c.site, c.customer_id, c.affiliate_type, c.product_id, c.period,
         c.qty, c.setup,
         CASE WHEN c.affiliate_type = 1 THEN s.on_hand END AS on_hand,
         CASE WHEN c.affiliate_type = 1 THEN s.backlog END AS backlog,
         CASE WHEN c.affiliate_type = 1 THEN s.stock_service END AS stock_service,
         CASE WHEN c.affiliate_type = 1 THEN s.backlog_ratio END AS backlog_ratio,
         CASE WHEN c.affiliate_type = 1 THEN s.below_safety END AS below_safety,
         CASE WHEN c.affiliate_type = 1 AND c.period = f.first_period THEN u.unmet END AS unmet
  FROM wcells c
  LEFT JOIN wstock s ON s.scenario = c.scenario AND s.iteration = c.iteration
        AND s.customer_id = c.customer_id AND s.product_id = c.product_id AND s.period = c.period
  LEFT JOIN wunmet u ON u.scenario = c.scenario AND u.iteration = c.iteration AND u.site = c.site
        AND u.customer_id = c.customer_id AND u.product_id = c.product_id
  JOIN wfirst f ON f.scenario = c.scenario AND f.iteration = c.iteration
)
