-- with: cells, ogrid, uprices
WITH later AS (SELECT * FROM cells WHERE iteration > 1),
made AS (SELECT scenario, iteration, customer_id, product_id, sum(qty) AS qty FROM later GROUP BY ALL),
dem AS (SELECT customer_id, product_id, sum(demand) AS demand FROM ogrid GROUP BY ALL),
pr AS (SELECT customer_id, product_id, avg(price) AS price FROM uprices GROUP BY ALL),
svc AS (SELECT scenario, iteration, customer_id, product_id, avg(value) AS service FROM sv WHERE var = 's' GROUP BY ALL),
ctry AS (SELECT customer_id, min(country) AS country FROM customer_countries GROUP BY ALL),
lab AS (SELECT DISTINCT product_id, array_to_string(coalesce(string_split(product_id, '_')[3:], []), ' ') AS label FROM product_variants),
rows AS (
  SELECT m.scenario, m.iteration, m.customer_id, m.product_id,
         CASE WHEN d.demand > 0 THEN m.qty / CAST(d.demand AS DOUBLE) END AS fill,
         coalesce(s.service, 1.0) AS mean_service, p.price, c.country, l.label
  FROM made m LEFT JOIN dem d USING (customer_id, product_id)
  LEFT JOIN pr p USING (customer_id, product_id)
  LEFT JOIN svc s USING (scenario, iteration, customer_id, product_id)
  LEFT JOIN ctry c ON c.customer_id = m.customer_id
  LEFT JOIN lab l ON l.product_id = m.product_id
)
SELECT *, max(fill) OVER () AS max_fill FROM rows
