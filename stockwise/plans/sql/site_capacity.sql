-- with: scap
SELECT * FROM scap
