SELECT
    loads.load_id, id,
    arg_max(COLUMNS('^(name|breed_group|temperament|life_span|weight__metric)$'), (seen.load_id, raw_row_id)),
    bool_or(seen.load_id = loads.load_id) AS listed
FROM (SELECT DISTINCT load_id FROM breed_history) AS loads
JOIN breed_history AS seen ON seen.load_id <= loads.load_id
GROUP BY loads.load_id, id
