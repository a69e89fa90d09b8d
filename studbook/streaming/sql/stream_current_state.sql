SELECT
    last(raw_row_id ORDER BY load_id, raw_row_id) AS raw_row_id,
    max(load_id) AS load_id,
    id,
    arg_max(COLUMNS(* EXCLUDE (raw_row_id, load_id, id)), (load_id, raw_row_id))
FROM breed_history
GROUP BY id
