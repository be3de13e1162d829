-- with: projection
SELECT * FROM projection
