-- with: sv
cells AS (
  SELECT scenario, iteration, site, customer_id, affiliate_type, product_id, period, value AS qty
  FROM sv WHERE var = 'x'
)
