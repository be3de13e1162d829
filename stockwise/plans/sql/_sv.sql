sv_long AS (
  SELECT scenario, iteration, split_part(name, '[', 1) AS var,
         string_split(regexp_extract(name, '\[(.*)\]', 1), ',') AS idx, value
  FROM solver_values
),
sv AS (
  SELECT *,
    CASE WHEN var IN ('x', 'y', 'd') THEN idx[1] END AS site,
    CASE WHEN var IN ('x', 'y', 'd') THEN idx[2] WHEN var IN ('v', 'q', 's', 'sl', 'z') THEN idx[1] END AS customer_id,
    CASE WHEN var IN ('x', 'y') THEN TRY_CAST(idx[3] AS INTEGER) END AS affiliate_type,
    CASE WHEN var IN ('x', 'y') THEN idx[4] WHEN var IN ('v', 'q', 's', 'sl', 'z') THEN idx[2]
         WHEN var = 'd' THEN idx[3] END AS product_id,
    CASE WHEN var IN ('x', 'y') THEN TRY_CAST(idx[5] AS INTEGER)
         WHEN var IN ('v', 'q', 's', 'sl', 'z') THEN TRY_CAST(idx[3] AS INTEGER) END AS period
  FROM sv_long
)
