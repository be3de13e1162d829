-- with: ranked
SELECT scenario, iteration, s_total, backlog_total, service, revenue FROM ranked WHERE optimal = 1
