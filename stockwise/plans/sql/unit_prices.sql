-- with: uprices
SELECT * FROM uprices
