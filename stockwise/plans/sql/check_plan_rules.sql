-- with: checks
SELECT * FROM chk_rules
