-- with: front
SELECT * FROM front_fill
