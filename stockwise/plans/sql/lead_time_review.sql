-- with: leads
SELECT customer_id, planned_days, count(s.lead_days) AS deliveries, avg(s.lead_days) AS actual_days,
       CASE WHEN planned_days IS NOT NULL THEN count(*) FILTER (s.lead_days > planned_days + 1e-6) END AS late
FROM (SELECT customer_id, avg(lead_days) AS planned_days FROM leads GROUP BY 1 HAVING count(lead_days) > 0) p
FULL JOIN (SELECT customer_id, lead_days FROM shipments WHERE lead_days IS NOT NULL) s USING (customer_id)
GROUP BY customer_id, planned_days
