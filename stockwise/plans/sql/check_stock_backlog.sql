-- with: wide
SELECT scenario, iteration, site, customer_id, affiliate_type, product_id, period, on_hand, backlog
FROM wide WHERE on_hand > 0.1 AND backlog > 0.1
