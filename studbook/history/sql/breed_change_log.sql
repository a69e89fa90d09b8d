SELECT id, column_name, load_id, raw_row_id, old_value, value AS new_value
FROM filled_cells
WHERE value <> old_value
