SELECT 'old' AS batch, * EXCLUDE (row_id) FROM $clean_kills
UNION ALL BY NAME
SELECT 'new' AS batch, * FROM $match_dataset
