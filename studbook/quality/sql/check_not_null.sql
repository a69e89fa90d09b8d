SELECT relation, column_name, row_label, count(*) AS num_rows
FROM null_cells
WHERE is_null
GROUP BY ALL
