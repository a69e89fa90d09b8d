WITH listings AS (
    SELECT DISTINCT ON (id, load_id) id, load_id, [*COLUMNS(* EXCLUDE (raw_row_id, load_id, id))] AS content
    FROM breed_history
    WHERE id IS NOT NULL
    ORDER BY raw_row_id DESC
),
steps AS (
    SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS previous_load_id
    FROM (SELECT DISTINCT load_id FROM breed_history)
),
earlier AS (
    SELECT steps.load_id, id, content AS was FROM steps JOIN listings ON listings.load_id = previous_load_id
)
SELECT
    load_id, previous_load_id,
    count(content) FILTER (was IS NULL) AS num_added,
    count(was) FILTER (content IS NULL) AS num_removed,
    count(*) FILTER (to_json(content) <> to_json(was)) AS num_changed,
    count(*) FILTER (to_json(content) = to_json(was)) AS num_unchanged
FROM steps LEFT JOIN (SELECT * FROM listings FULL JOIN earlier USING (load_id, id)) USING (load_id)
WHERE previous_load_id IS NOT NULL
GROUP BY ALL
