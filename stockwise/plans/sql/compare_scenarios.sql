-- with: reps, norm
SELECT r.scenario, r.role, r.iteration, s.score AS service_score, v.score AS revenue_score,
       f.score AS fill_score, u.score AS setup_score
FROM reps r
LEFT JOIN nservice s USING (scenario, iteration) LEFT JOIN nrevenue v USING (scenario, iteration)
LEFT JOIN nfill f USING (scenario, iteration) LEFT JOIN nsetup u USING (scenario, iteration)
WHERE r.iteration IS NOT NULL
