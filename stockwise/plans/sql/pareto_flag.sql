-- with: ranked
SELECT scenario, iteration, CAST(service AS DOUBLE) AS service, CAST(revenue AS DOUBLE) AS revenue,
       CAST(dominated AS INTEGER) AS dominated
FROM dom
