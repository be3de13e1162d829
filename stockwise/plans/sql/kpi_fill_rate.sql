-- with: reps, fill, scap
SELECT r.scenario, r.role, r.iteration,
       round_even(avg(f.fill) * 1000.0, 0) / 1000.0 AS mean_fill,
       round_even(stddev_pop(f.fill) * 1000.0, 0) / 1000.0 AS std_fill,
       CAST(count(*) FILTER (WHERE f.scenario IS NOT NULL AND f.fill IS NULL) AS BIGINT) AS skipped
FROM reps r LEFT JOIN lane_fill f USING (scenario, iteration) WHERE r.iteration IS NOT NULL
GROUP BY r.scenario, r.role, r.iteration
