WITH breeds AS (
    SELECT id, arg_max(name, (load_id, raw_row_id)) AS breed_name,
        min(load_id) AS first_load_id, max(load_id) AS last_load_id
    FROM breed_history
    GROUP BY id
)
SELECT breeds.*, count(*) AS loads_missed
FROM breeds JOIN load_runs ON run_status = 'loaded' AND load_id > last_load_id
WHERE id IS NOT NULL AND breed_name IS NOT NULL
GROUP BY ALL
