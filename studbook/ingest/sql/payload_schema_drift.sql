WITH RECURSIVE nodes(load_id, fetch_id, record_index, keys, value) AS (
    SELECT load_id, fetch_id, record_index, []::VARCHAR[], record FROM landed_records
    UNION ALL
    SELECT load_id, fetch_id, record_index, list_append(keys, member.key), coalesce(member.value, 'null')
    FROM (
        SELECT *, unnest(map_entries(value::MAP(VARCHAR, JSON))) AS member
        FROM nodes
        WHERE json_type(value) = 'OBJECT'
    )
)
SELECT
    load_id,
    array_to_string(keys, '__') AS path,
    CASE
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('NULL', 'BOOLEAN', 'ARRAY') THEN lower(json_type(value))
        ELSE 'number' END AS json_type,
    count(DISTINCT (fetch_id, record_index)) AS num_records,
    any_value(array_to_string(keys, '__') NOT IN (SELECT column_name FROM (DESCRIBE breed_history))) AS is_new
FROM nodes
WHERE json_type(value) <> 'OBJECT'
GROUP BY 1, 2, 3
