SELECT period, avg(capacity) AS mean_capacity FROM line_capacity GROUP BY period
