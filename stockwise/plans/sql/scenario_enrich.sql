-- with: wide, stock_pos, fgrid, ogrid
SELECT w.scenario, w.iteration, w.site, w.customer_id, w.affiliate_type, w.product_id, w.period, w.qty,
       CAST(CASE WHEN w.period = 46 THEN s.opening_stock ELSE 0 END AS BIGINT) AS opening_stock,
       s.safety_stock, f.forecast, CAST(coalesce(o.demand, 0) AS BIGINT) AS demand
FROM wide w
LEFT JOIN stock_pos s ON s.customer_id = w.customer_id AND s.product_id = w.product_id
LEFT JOIN fgrid f ON f.customer_id = w.customer_id AND f.product_id = w.product_id AND f.period = w.period
LEFT JOIN ogrid o ON o.site = w.site AND o.customer_id = w.customer_id AND o.affiliate_type = w.affiliate_type
              AND o.product_id = w.product_id AND o.period = w.period
