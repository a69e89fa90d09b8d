WITH texts AS (
    UNPIVOT (SELECT DISTINCT raw_row_id, life_span, weight__metric, height__metric FROM breed_history)
    ON life_span, weight__metric, height__metric INTO NAME column_name VALUE text
)
SELECT
    column_name,
    regexp_replace(text, '[0-9]+(\.[0-9]+)?', '#', 'g') AS shape,
    count(*) AS num_rows,
    count(DISTINCT text) AS num_texts,
    min(text) AS example,
    min(list_min(regexp_extract_all(text, '[0-9]+(\.[0-9]+)?')::DOUBLE[])) AS min_number,
    max(list_max(regexp_extract_all(text, '[0-9]+(\.[0-9]+)?')::DOUBLE[])) AS max_number
FROM texts
GROUP BY ALL
