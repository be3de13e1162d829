-- with: reps
SELECT r.scenario, r.role, r.iteration,
       round_even(k.service * 100.0, 0) / 100.0 AS service, round_even(k.revenue, 0) AS revenue
FROM reps r JOIN ranked k USING (scenario, iteration)
