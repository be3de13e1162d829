-- with: vdemand
SELECT * FROM vdemand
