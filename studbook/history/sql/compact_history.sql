SELECT *
FROM (SELECT DISTINCT * FROM breed_history)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_id, raw_row_id)
        IN (1, count(*) OVER (PARTITION BY id))
    OR raw_row_id IN (SELECT raw_row_id FROM filled_cells WHERE value IS DISTINCT FROM old_value)
