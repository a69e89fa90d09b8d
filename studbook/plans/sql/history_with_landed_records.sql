-- The row ids here only put the rows in order; the loader's own differ.
SELECT * REPLACE ('0' || raw_row_id AS raw_row_id) FROM breed_history
UNION ALL BY NAME
SELECT
    * EXCLUDE (fetch_id, record_index),
    printf('1%020d', row_number() OVER (ORDER BY fetch_id, record_index)) AS raw_row_id
FROM stream_load_payloads
