SELECT (SELECT count(DISTINCT product_id) FROM product_variants) AS products,
       (SELECT count(DISTINCT customer_id) FROM product_variants) AS customers,
       (SELECT count(DISTINCT line_id) FROM line_capacity) AS lines,
       (SELECT count(DISTINCT site) FROM line_capacity) AS sites,
       (SELECT CAST(coalesce(sum(volume), 0) AS BIGINT) FROM forecast WHERE fiscal_year = 2025) AS demand,
       (SELECT avg(lead_days) FROM lead_times) AS mean_lead_days
