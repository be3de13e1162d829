SELECT site, list(line_id ORDER BY row_id) AS line_ids FROM line_capacity GROUP BY site
