lanes AS (SELECT DISTINCT site, customer_id, product_id FROM product_variants WHERE affiliate_type = 1)
