leads AS (
  SELECT site, customer_id, lead_days, CAST(ceil(lead_days / 7) AS INTEGER) AS lead_weeks
  FROM lead_times QUALIFY row_number() OVER (PARTITION BY site, customer_id ORDER BY row_id) = 1
)
