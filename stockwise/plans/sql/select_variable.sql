-- with: sv
SELECT scenario, iteration, site, customer_id, affiliate_type, product_id, period, value
FROM sv WHERE var = 'x'
