-- DuckDB's levenshtein counts bytes, so it only narrows the pairs; the edit is found by character.
WITH names AS (SELECT DISTINCT breed_name, name_key, length(name_key) AS size FROM plain_names),
close AS MATERIALIZED (
    SELECT a.breed_name AS name_a, b.breed_name AS name_b, a.name_key AS x, b.name_key AS y
    FROM names AS a JOIN names AS b ON a.breed_name < b.breed_name AND abs(a.size - b.size) <= 1
    WHERE levenshtein(a.name_key, b.name_key) <= 4
)
SELECT name_a, name_b, (x <> y)::INT AS distance
FROM close
WHERE x = y OR list_bool_or([
    left(x, i) = left(y, i) AND (
        substr(x, i + 2) IN (substr(y, i + 1), substr(y, i + 2)) OR substr(x, i + 1) = substr(y, i + 2))
    FOR i IN range(greatest(length(x), length(y)))
])
