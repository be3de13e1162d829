-- with: vdemand
SELECT 'region' AS grouping, region, CAST(NULL AS VARCHAR) AS product_id, CAST(sum(coalesce(demand, 0)) AS BIGINT) AS demand
FROM vdemand GROUP BY region
UNION ALL
SELECT 'product', NULL, product_id, CAST(sum(coalesce(demand, 0)) AS BIGINT) FROM vdemand GROUP BY product_id
UNION ALL
SELECT 'region_product', region, product_id, CAST(sum(coalesce(demand, 0)) AS BIGINT) FROM vdemand GROUP BY region, product_id
