WITH breed_history AS (FROM history_with_landed_records)
SELECT * FROM {gold_breeds}
