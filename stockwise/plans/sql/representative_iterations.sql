-- with: reps
SELECT * FROM reps
