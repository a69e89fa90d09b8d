SELECT
    load_id,
    count(*) AS num_rows,
    count(*) - count(id) AS null_ids,
    count(*) - count(name) AS null_names,
    count(*) - count(temperament) AS null_temperaments,
    count(*) FILTER (list_min(years) < 0.5 OR list_max(years) >= 25.5) AS bad_life_spans,
    count(*) FILTER (list_contains(sizes, 0)) AS bad_sizes
FROM (
    SELECT DISTINCT
        *,
        regexp_extract_all(life_span, '[0-9]+(\.[0-9]+)?')::DOUBLE[] AS years,
        regexp_extract_all(concat_ws(' ', weight__metric, height__metric), '[0-9]+(\.[0-9]+)?')::DOUBLE[]
            AS sizes
    FROM breed_history
)
GROUP BY load_id
