-- with: fc_metrics
SELECT country, customer_id, product_id, n, mape, bias, mae, r2 FROM fc_metrics
