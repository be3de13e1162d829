-- with: stock_pos
SELECT * FROM stock_pos
