-- with: checks
SELECT * FROM chk_demand
