SELECT DISTINCT product_id,
       array_to_string(coalesce(string_split(product_id, '_')[3:], []), ' ') AS label,
       array_to_string(coalesce(string_split(product_id, '_')[3:5], []), ' ') AS short_label
FROM product_variants
