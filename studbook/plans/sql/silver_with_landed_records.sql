WITH breed_history AS (FROM history_with_landed_records)
SELECT * EXCLUDE (raw_row_id) FROM {silver_breeds}
