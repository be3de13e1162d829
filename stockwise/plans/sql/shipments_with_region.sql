-- with: shipped
SELECT * FROM shipped
