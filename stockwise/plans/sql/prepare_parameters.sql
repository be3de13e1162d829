-- with: stock_pos, fgrid, scap, lanes, leads, ogrid, uprices
SELECT 'stock_position' AS table_name, count(*) AS rows FROM stock_pos
UNION ALL SELECT 'forecast_grid', count(*) FROM fgrid
UNION ALL SELECT 'site_capacity', count(*) FROM scap
UNION ALL SELECT 'supply_lanes', count(*) FROM lanes
UNION ALL SELECT 'lane_lead_times', count(*) FROM leads
UNION ALL SELECT 'order_grid', count(*) FROM ogrid
UNION ALL SELECT 'unit_prices', count(*) FROM uprices
UNION ALL SELECT 'index_sets', count(*) FROM (
  SELECT DISTINCT dimension, value FROM (
    SELECT 'site' AS dimension, site AS value FROM product_variants
    UNION ALL SELECT 'stock_customer', customer_id FROM product_variants WHERE affiliate_type = 1
    UNION ALL SELECT 'customer', customer_id FROM product_variants
    UNION ALL SELECT 'product', product_id FROM product_variants
    UNION ALL SELECT 'type', CAST(affiliate_type AS VARCHAR) FROM product_variants
  ) WHERE value IS NOT NULL)
