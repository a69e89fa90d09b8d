WITH newest AS (
    SELECT DISTINCT ON (id, column_name) * FROM filled_cells ORDER BY load_id DESC, raw_row_id DESC
)
SELECT
    newest.id, column_name, value, newest.load_id AS source_load_id, raw_row_id AS source_row_id,
    count(*) AS loads_behind
FROM newest JOIN (SELECT DISTINCT id, load_id FROM breed_history) AS listings
    ON listings.id IS NOT DISTINCT FROM newest.id AND listings.load_id > newest.load_id
GROUP BY ALL
