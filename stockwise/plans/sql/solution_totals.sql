-- with: totals
SELECT scenario, iteration, CAST(s_total AS DOUBLE) AS s_total, CAST(backlog_total AS DOUBLE) AS backlog_total,
       CAST(service AS DOUBLE) AS service, CAST(revenue AS DOUBLE) AS revenue
FROM totals
