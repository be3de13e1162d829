-- with: sv
SELECT scenario, iteration, var, idx, value FROM sv_long
