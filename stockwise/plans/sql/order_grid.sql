-- with: ogrid
SELECT * FROM ogrid
