WITH parsed AS (
    SELECT
        record_no, id, name, temperament,
        [try_cast(round(n::DOUBLE) AS BIGINT)
            FOR n IN regexp_extract_all(life_span, '[0-9]+(\.[0-9]+)?')[:2]] AS years,
        regexp_extract_all(weight.metric, '[0-9]+(\.[0-9]+)?')[:2]::DOUBLE[] AS kg,
        regexp_extract_all(height.metric, '[0-9]+(\.[0-9]+)?')[:2]::DOUBLE[] AS cm,
        count(name) OVER (PARTITION BY name ORDER BY id NULLS FIRST, record_no) > 1 AS is_repeat
    FROM breed_records
)
SELECT record_no, id, name, list_filter([
    if(temperament IS NULL, 'empty temperament_list', NULL),
    if(years[1] NOT BETWEEN 1 AND 25, 'life_span_min_years out of range', NULL),
    if(years[-1] NOT BETWEEN 1 AND 25, 'life_span_max_years out of range', NULL),
    if(years[1] > years[-1], 'life_span_min_years > life_span_max_years', NULL),
    if(kg[1] <= 0, 'weight_metric_min_kg <= 0', NULL),
    if(kg[-1] <= 0, 'weight_metric_max_kg <= 0', NULL),
    if(kg[1] > kg[-1], 'weight_metric_min_kg > weight_metric_max_kg', NULL),
    if(cm[1] <= 0, 'height_metric_min_cm <= 0', NULL),
    if(cm[-1] <= 0, 'height_metric_max_cm <= 0', NULL),
    if(cm[1] > cm[-1], 'height_metric_min_cm > height_metric_max_cm', NULL),
    if(is_repeat, 'duplicate breed_name (kept one row, string-order tie-break on id)', NULL)
], lambda reason: reason IS NOT NULL) AS reasons
FROM parsed
