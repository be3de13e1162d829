-- with: norm
SELECT * FROM nfill
