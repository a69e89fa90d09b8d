SELECT
    id, column_name,
    arg_max(value, (load_id, raw_row_id)) AS value_before,
    arg_max(value, (load_id, raw_row_id)) FILTER (run_status IS DISTINCT FROM 'failed') AS value_after
FROM filled_cells LEFT JOIN load_runs USING (load_id)
GROUP BY ALL
HAVING value_before IS DISTINCT FROM value_after
