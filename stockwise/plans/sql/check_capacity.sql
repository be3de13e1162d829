-- with: checks
SELECT * FROM chk_capacity
