-- with: lanes
SELECT * FROM lanes
