-- with: wide, stock_pos
SELECT w.scenario, w.iteration, w.site, w.customer_id, w.affiliate_type, w.product_id, w.period,
       w.on_hand, w.stock_service, s.safety_stock
FROM wide w LEFT JOIN stock_pos s USING (customer_id, product_id)
WHERE s.safety_stock > w.on_hand + 0.1 AND w.stock_service = 1
