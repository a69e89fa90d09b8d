SELECT * EXCLUDE (raw_row_id) FROM breed_history
UNION ALL BY NAME
SELECT '1742436000.000000' AS load_id, * EXCLUDE (record_no) FROM flattened_records
