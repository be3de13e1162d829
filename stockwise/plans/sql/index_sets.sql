SELECT DISTINCT dimension, value FROM (
  SELECT 'site' AS dimension, site AS value FROM product_variants
  UNION ALL SELECT 'stock_customer', customer_id FROM product_variants WHERE affiliate_type = 1
  UNION ALL SELECT 'customer', customer_id FROM product_variants
  UNION ALL SELECT 'product', product_id FROM product_variants
  UNION ALL SELECT 'type', CAST(affiliate_type AS VARCHAR) FROM product_variants
) WHERE value IS NOT NULL
