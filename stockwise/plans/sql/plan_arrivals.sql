-- with: arrivals
SELECT scenario, iteration, customer_id, product_id, CAST(period AS INTEGER) AS period, arrivals FROM arrivals
