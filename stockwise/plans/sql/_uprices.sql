first_price AS (
  SELECT customer_id, product_id, price FROM prices
  QUALIFY row_number() OVER (PARTITION BY customer_id, product_id ORDER BY row_id) = 1
),
uprices AS (
  SELECT v.customer_id, v.affiliate_type, v.product_id, CAST(p.price AS DOUBLE) AS price
  FROM (SELECT DISTINCT customer_id, affiliate_type, product_id FROM product_variants) v
  LEFT JOIN first_price p USING (customer_id, product_id)
)
