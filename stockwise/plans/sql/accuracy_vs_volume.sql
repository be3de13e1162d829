-- with: fc_metrics
SELECT country, customer_id, product_id, mape, bias, mae, r2, mean_realised, mean_forecast,
       mean_forecast / nullif(mean_realised, 0) AS ratio
FROM fc_metrics
