-- with: projection, unmet, uprices
WITH runs AS (SELECT DISTINCT scenario, iteration FROM plan),
svc AS (
  SELECT scenario, iteration,
         coalesce(sum(CAST(stock_service AS DECIMAL(23,9))), 0) - coalesce(sum(CAST(backlog_ratio AS DECIMAL(23,9))), 0) AS service
  FROM projection GROUP BY ALL
),
rev AS (
  SELECT p.scenario, p.iteration,
         coalesce(sum(CAST(p.qty AS DECIMAL(20,0)) * CAST(u.price AS DECIMAL(14,6))), 0) AS revenue
  FROM plan p LEFT JOIN uprices u USING (customer_id, affiliate_type, product_id) GROUP BY ALL
),
lost AS (SELECT scenario, iteration, sum(unmet) AS unmet FROM unmet GROUP BY ALL)
SELECT r.scenario, r.iteration, CAST(coalesce(s.service, 0) AS DOUBLE) AS service,
       CAST(coalesce(v.revenue, 0) AS DOUBLE) AS revenue, CAST(coalesce(l.unmet, 0) AS BIGINT) AS unmet,
       CAST(coalesce(v.revenue, 0) - CAST(1.8 AS DECIMAL(10,4)) * CAST(coalesce(l.unmet, 0) AS DECIMAL(20,0)) AS DOUBLE) AS objective
FROM runs r LEFT JOIN svc s USING (scenario, iteration) LEFT JOIN rev v USING (scenario, iteration)
LEFT JOIN lost l USING (scenario, iteration)
