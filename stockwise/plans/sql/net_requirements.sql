-- with: stock_pos, fgrid, lanes, leads
WITH need AS (
  SELECT s.customer_id, s.product_id, f.period,
         greatest(0, ceil(s.safety_stock) + sum(f.forecast) OVER (
           PARTITION BY s.customer_id, s.product_id ORDER BY f.period
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - s.opening_stock) AS n
  FROM stock_pos s JOIN fgrid f USING (customer_id, product_id)
),
lane AS (
  SELECT l.customer_id, l.product_id, arg_min(l.site, (t.lead_weeks, l.site)) AS site,
         min(t.lead_weeks) AS lead
  FROM lanes l JOIN leads t ON t.site = l.site AND t.customer_id = l.customer_id
  WHERE t.lead_weeks IS NOT NULL GROUP BY ALL
),
kept AS (
  SELECT n.*, l.site, l.lead FROM need n JOIN lane l USING (customer_id, product_id)
  WHERE n.period > 46 AND n.period - l.lead >= 46
),
req AS (
  SELECT *, n - lag(n, 1, 0) OVER (PARTITION BY customer_id, product_id ORDER BY period) AS requirement FROM kept
)
SELECT site, customer_id, product_id, CAST(period - lead AS INTEGER) AS period, period AS need_period,
       CAST(requirement AS BIGINT) AS requirement
FROM req WHERE requirement > 0
