cust1 AS (
  SELECT customer_id, affiliate_type, country, region, country_group FROM customer_countries
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY affiliate_type, country, region, country_group) = 1
)
