-- with: cust1
shipped AS (
  SELECT s.shipment_id, s.customer_id, s.delivered_at, s.mode, s.lead_days, c.country_group, c.region
  FROM shipments s LEFT JOIN cust1 c USING (customer_id)
)
