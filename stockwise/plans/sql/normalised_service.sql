-- with: ranked
SELECT scenario, iteration,
       CASE WHEN max(service) OVER () <> min(service) OVER ()
            THEN (service - min(service) OVER ()) / (max(service) OVER () - min(service) OVER ()) END AS score
FROM ranked
