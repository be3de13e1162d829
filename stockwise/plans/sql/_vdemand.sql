-- with: cust1
vdemand AS (
  SELECT p.customer_id, p.product_id, CAST(d.demand AS BIGINT) AS demand, c.country, c.region
  FROM (SELECT DISTINCT customer_id, product_id FROM product_variants) p
  LEFT JOIN (SELECT customer_id, product_id, sum(volume) AS demand FROM forecast WHERE fiscal_year = 2025 GROUP BY ALL) d
    USING (customer_id, product_id)
  LEFT JOIN cust1 c USING (customer_id)
)
