-- with: fc_pairs
SELECT country, customer_id, product_id, count(*) AS n, 100 * avg(abs(p.realised - p.forecast) / p.realised) AS mape,
       100 * avg(abs(p.realised - o.realised) / p.realised) AS naive_mape,
       round(100 * avg(abs(p.realised - o.realised) / p.realised) - 100 * avg(abs(p.realised - p.forecast) / p.realised), 6) AS value_added
FROM fc_pairs p JOIN fc_realised o USING (country, customer_id, product_id)
WHERE o.realised IS NOT NULL AND year(o.fiscal_date) = year(p.fiscal_date) - 1
  AND month(o.fiscal_date) = month(p.fiscal_date) AND day(o.fiscal_date) = day(p.fiscal_date)
GROUP BY ALL
