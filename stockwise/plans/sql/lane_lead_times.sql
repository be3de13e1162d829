-- with: leads
SELECT * FROM leads
