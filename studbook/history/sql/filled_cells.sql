-- Every non-null attribute of every distinct raw row, with the id's value before it.
SELECT *, lag(value) OVER (PARTITION BY id, column_name ORDER BY load_id, raw_row_id) AS old_value
FROM (
    UNPIVOT (SELECT DISTINCT * FROM breed_history)
    ON COLUMNS(* EXCLUDE (raw_row_id, load_id, id)) INTO NAME column_name VALUE value
)
