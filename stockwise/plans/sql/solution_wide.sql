-- with: wide
SELECT * FROM wide
