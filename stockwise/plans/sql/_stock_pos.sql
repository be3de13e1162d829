stock_variants AS (
  SELECT DISTINCT customer_id, product_id FROM product_variants WHERE affiliate_type = 1
),
stock_pos AS (
  SELECT sv.customer_id, sv.product_id,
         CAST(coalesce(i.opening_stock, 0) AS BIGINT) AS opening_stock,
         CAST(s.safety_stock AS DOUBLE) AS safety_stock
  FROM stock_variants sv
  LEFT JOIN (SELECT customer_id, product_id, sum(qty) AS opening_stock FROM inventory GROUP BY ALL) i
    USING (customer_id, product_id)
  LEFT JOIN (SELECT customer_id, product_id, safety_stock FROM safety_stock
             QUALIFY row_number() OVER (PARTITION BY customer_id, product_id ORDER BY row_id) = 1) s
    USING (customer_id, product_id)
)
