-- with: unmet
SELECT * FROM unmet
