-- with: cust1
WITH t AS (
  SELECT c.country, CAST(sum(f.volume) AS BIGINT) AS demand
  FROM forecast f JOIN cust1 c USING (customer_id) WHERE f.fiscal_year = 2025 GROUP BY c.country
)
SELECT CAST(row_number() OVER (ORDER BY demand DESC, country) AS INTEGER) AS rank, country, demand
FROM t ORDER BY demand DESC, country LIMIT 25
