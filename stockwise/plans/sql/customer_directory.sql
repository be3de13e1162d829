SELECT customer_id, country, CAST(sum(affiliate_type) AS BIGINT) AS affiliate_type
FROM customer_countries GROUP BY customer_id, country
