-- with: horizon
ogrid AS (
  SELECT v.site, v.customer_id, v.affiliate_type, v.product_id, h.period,
         CAST(coalesce(sum(o.qty), 0) AS BIGINT) AS demand
  FROM (SELECT DISTINCT site, customer_id, affiliate_type, product_id FROM product_variants) v
  CROSS JOIN horizon h
  LEFT JOIN open_orders o
    ON o.site = v.site AND o.customer_id = v.customer_id AND o.product_id = v.product_id
   AND o.period = h.period AND (o.affiliate_type = v.affiliate_type OR o.affiliate_type IS NULL)
  GROUP BY v.site, v.customer_id, v.affiliate_type, v.product_id, h.period
)
