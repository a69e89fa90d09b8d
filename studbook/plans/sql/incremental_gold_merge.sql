WITH extended AS (
    SELECT * REPLACE ('0' || load_id AS load_id) FROM breed_history
    UNION ALL BY NAME
    SELECT * EXCLUDE (record_no), '1' AS load_id,
        printf('%020d', row_number() OVER (ORDER BY record_no)) AS raw_row_id
    FROM flattened_records
),
rebuilt AS (WITH breed_history AS (FROM extended) SELECT * FROM {gold_breeds}),
paired AS (
    SELECT
        coalesce(was.breed_id, now.breed_id) AS breed_id,
        CASE WHEN was.breed_name IS NULL THEN 'insert' WHEN now.breed_name IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
        was.breed_name AS old_name, now.breed_name AS new_name,
        to_json(was) AS old_row, to_json(now) AS new_row
    FROM gold_breeds AS was FULL JOIN rebuilt AS now ON was.breed_id IS NOT DISTINCT FROM now.breed_id
)
SELECT breed_id, change_type, old_name, new_name, list_sort([
    name FOR name IN json_keys(old_row)
    IF change_type = 'update' AND (old_row ->> name) IS DISTINCT FROM (new_row ->> name)
]) AS changed_columns
FROM paired
WHERE old_row <> new_row
