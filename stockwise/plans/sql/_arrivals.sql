-- with: plan, leads
arrivals AS (
  SELECT p.scenario, p.iteration, p.customer_id, p.product_id, p.period + l.lead_weeks AS period,
         CAST(sum(p.qty) AS BIGINT) AS arrivals
  FROM plan p JOIN leads l ON l.site = p.site AND l.customer_id = p.customer_id
  WHERE p.affiliate_type = 1 AND l.lead_weeks IS NOT NULL
    AND p.period + l.lead_weeks > 46 AND p.period + l.lead_weeks <= 52
  GROUP BY ALL
)
