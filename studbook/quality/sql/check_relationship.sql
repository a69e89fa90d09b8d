WITH orphans(child, value) AS (
    SELECT 'gold_breeds.breed_id', breed_id FROM gold_breeds ANTI JOIN silver_breeds ON breed_id = id
    UNION ALL SELECT 'breed_records.id', id FROM breed_records ANTI JOIN silver_breeds USING (id)
    UNION ALL SELECT 'breed_history.load_id', load_id FROM breed_history ANTI JOIN load_runs USING (load_id)
)
SELECT child, value, count(*) AS num_rows FROM orphans WHERE value IS NOT NULL GROUP BY ALL
