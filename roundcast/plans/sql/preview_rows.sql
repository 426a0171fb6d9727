SELECT * FROM $clean_kills ORDER BY row_id LIMIT 5
