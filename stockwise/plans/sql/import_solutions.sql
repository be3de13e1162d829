-- with: ranked
SELECT * FROM ranked
