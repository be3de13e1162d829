-- with: fgrid
SELECT * FROM fgrid
