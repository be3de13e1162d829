-- with: stock_pos, fc_pairs
SELECT s.customer_id, s.product_id, s.safety_stock, coalesce(months, 0) AS months, demand, error_sd, lead_mean, lead_sd,
       1.645 * sqrt(error_sd ** 2 * lead_mean / 30 + demand ** 2 * (lead_sd / 30) ** 2) AS needed
FROM stock_pos s
LEFT JOIN (SELECT customer_id, product_id, count(*) AS months, avg(realised) AS demand,
                  stddev_samp(forecast - realised) AS error_sd FROM fc_pairs GROUP BY ALL) e USING (customer_id, product_id)
LEFT JOIN (SELECT customer_id, avg(lead_days) AS lead_mean, stddev_samp(lead_days) AS lead_sd
           FROM shipments GROUP BY ALL) l USING (customer_id)
