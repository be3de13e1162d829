-- with: ranked, fill, scap
nfill AS (
  SELECT scenario, iteration, mean_fill,
         CASE WHEN max(mean_fill) OVER () <> min(mean_fill) OVER ()
              THEN (mean_fill - min(mean_fill) OVER ()) / (max(mean_fill) OVER () - min(mean_fill) OVER ()) END AS score
  FROM (SELECT scenario, iteration, avg(fill) FILTER (WHERE demand > 0) AS mean_fill FROM lane_fill GROUP BY ALL)
),
nsetup AS (
  SELECT scenario, iteration, setups,
         1.0 - CASE WHEN max(setups) OVER () <> min(setups) OVER ()
              THEN (setups - min(setups) OVER ()) / (max(setups) OVER () - min(setups) OVER ()) END AS score
  FROM (SELECT scenario, iteration, sum(value) AS setups FROM sv WHERE var = 'y' AND iteration > 1 GROUP BY ALL)
),
nservice AS (
  SELECT scenario, iteration,
         CASE WHEN max(service) OVER () <> min(service) OVER ()
              THEN (service - min(service) OVER ()) / (max(service) OVER () - min(service) OVER ()) END AS score
  FROM ranked
),
nrevenue AS (
  SELECT scenario, iteration,
         CASE WHEN max(revenue) OVER () <> min(revenue) OVER ()
              THEN (revenue - min(revenue) OVER ()) / (max(revenue) OVER () - min(revenue) OVER ()) END AS score
  FROM ranked
)
