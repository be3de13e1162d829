-- with: fc_offsets
SELECT country, customer_id, product_id, fiscal_date, max(volume) AS realised
FROM fc_offsets WHERE diff IN (-2, -1) GROUP BY ALL
