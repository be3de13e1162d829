-- with: fc_offsets
SELECT * FROM fc_offsets
