WITH sightings AS (
    SELECT *, rank() OVER (PARTITION BY id, column_name, value ORDER BY load_id, raw_row_id) AS nth
    FROM filled_cells
)
SELECT
    column_name,
    count(DISTINCT [id]) AS changed_ids,
    count(*) AS num_changes,
    count(DISTINCT [id]) FILTER (nth > 1) AS flapping_ids,
    count(*) FILTER (nth > 1) AS num_reverts
FROM sightings
WHERE value <> old_value
GROUP BY column_name
