-- with: norm
SELECT * FROM nsetup
