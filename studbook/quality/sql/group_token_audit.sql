SELECT
    token, canonical,
    count(DISTINCT raw_row_id) AS num_rows,
    count(DISTINCT raw_row_id) FILTER (is_compound) AS compound_rows,
    count(DISTINCT id) AS num_ids,
    min(load_id) AS first_load_id
FROM breed_history JOIN group_text_parts ON text = breed_group
GROUP BY ALL
