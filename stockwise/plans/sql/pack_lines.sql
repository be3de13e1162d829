SELECT DISTINCT line_id FROM line_capacity WHERE process = 'PACK'
