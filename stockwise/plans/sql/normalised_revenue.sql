-- with: ranked
SELECT scenario, iteration,
       CASE WHEN max(revenue) OVER () <> min(revenue) OVER ()
            THEN (revenue - min(revenue) OVER ()) / (max(revenue) OVER () - min(revenue) OVER ()) END AS score
FROM ranked
