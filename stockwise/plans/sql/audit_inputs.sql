-- with: leads, uprices, stock_pos
WITH found AS (
  SELECT 'product_variants' AS table_name, unnest(list_filter([
           CASE WHEN site NOT IN (SELECT site FROM line_capacity) THEN 'no_capacity' END,
           CASE WHEN price IS NULL THEN 'no_price' END,
           CASE WHEN affiliate_type = 1 AND NOT EXISTS (FROM safety_stock s WHERE s.customer_id = v.customer_id AND s.product_id = v.product_id)
                THEN 'no_safety_stock' END,
           CASE WHEN affiliate_type = 1 AND lead_days IS NULL THEN 'no_lead_time' END], lambda x: x IS NOT NULL)) AS reason,
         site, customer_id, product_id
  FROM product_variants v LEFT JOIN leads USING (site, customer_id) LEFT JOIN first_price USING (customer_id, product_id)
  UNION ALL
  SELECT 'open_orders', 'unknown_variant', site, customer_id, product_id FROM open_orders o
  WHERE NOT EXISTS (FROM product_variants v WHERE v.site = o.site AND v.customer_id = o.customer_id AND v.product_id = o.product_id
                    AND v.affiliate_type = coalesce(o.affiliate_type, v.affiliate_type))
  UNION ALL
  SELECT t, 'no_stock_variant', NULL, customer_id, product_id
  FROM (SELECT 'forecast' AS t, customer_id, product_id FROM forecast UNION ALL SELECT 'inventory', customer_id, product_id FROM inventory)
  WHERE (customer_id, product_id) NOT IN (SELECT (customer_id, product_id) FROM stock_pos)
  UNION ALL
  SELECT * EXCLUDE (row_id) FROM (
    SELECT 'lead_times' AS t, 'overruled', site, customer_id, NULL AS product_id, row_id FROM lead_times
    UNION ALL SELECT 'safety_stock', 'overruled', NULL, customer_id, product_id, row_id FROM safety_stock
    UNION ALL SELECT 'prices', 'overruled', NULL, customer_id, product_id, row_id FROM prices)
  QUALIFY row_id > min(row_id) OVER (PARTITION BY t, site, customer_id, product_id)
)
SELECT table_name, reason, site, customer_id, product_id, count(*) AS rows FROM found GROUP BY ALL
