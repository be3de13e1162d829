-- with: fc_pairs
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY country, customer_id, product_id ORDER BY fiscal_date) - 1 AS t,
         count(*) OVER (PARTITION BY country, customer_id, product_id) AS n,
         realised - avg(realised) OVER (PARTITION BY country, customer_id, product_id) AS dev
  FROM fc_pairs
),
den AS (SELECT country, customer_id, product_id, n, sum(dev * dev) AS ss FROM s GROUP BY ALL),
lags AS (SELECT d.*, l.lag FROM den d, range(0, 13) l(lag) WHERE l.lag <= d.n - 1),
r AS (
  SELECT l.country, l.customer_id, l.product_id, l.lag, l.n,
         CASE WHEN l.ss <> 0 THEN coalesce(sum(a.dev * b.dev), 0) / l.ss END AS acf
  FROM lags l
  LEFT JOIN s a ON a.country = l.country AND a.customer_id = l.customer_id AND a.product_id = l.product_id
  LEFT JOIN s b ON b.country = l.country AND b.customer_id = l.customer_id AND b.product_id = l.product_id
               AND b.t = a.t + l.lag
  GROUP BY l.country, l.customer_id, l.product_id, l.lag, l.n, l.ss
)
SELECT country, customer_id, product_id, CAST(lag AS INTEGER) AS lag, acf,
       CASE WHEN lag = 0 THEN 0.0
            ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(acf * acf) FILTER (WHERE lag > 0) OVER (
                 PARTITION BY country, customer_id, product_id ORDER BY lag
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                 + CASE WHEN lag > 1 AND acf IS NULL THEN NULL ELSE 0 END) / n) END AS band
FROM r
