-- with: wide
SELECT scenario, iteration, site, customer_id, affiliate_type, product_id, period, qty, setup
FROM wide WHERE qty <= 0 AND setup > 0.1
