fc_offsets AS (
  SELECT country, customer_id, product_id, version, version_date, fiscal_date, volume,
         CAST(date_sub('month', version_date, fiscal_date) AS INTEGER) AS diff
  FROM (SELECT *, CAST(try_strptime(CAST(version AS VARCHAR), '%Y%m') AS DATE) AS version_date
        FROM forecast_history) h
  WHERE version_date IS NOT NULL AND fiscal_date IS NOT NULL
    AND date_sub('month', version_date, fiscal_date) BETWEEN -2 AND 3
)
