WITH cells AS (
    UNPIVOT (SELECT * FROM breed_history WHERE id IS NOT NULL)
    ON life_span, weight__metric, weight__imperial, height__metric, height__imperial
    INTO NAME field VALUE text
),
confirmed AS (
    SELECT id, field, text, max((load_id, raw_row_id)) AS version,
        [if(field = 'life_span', round(number), number)
            FOR number IN regexp_extract_all(text, '[0-9]+(\.[0-9]+)?')::DOUBLE[]] AS numbers
    FROM cells GROUP BY id, field, text HAVING count(DISTINCT load_id) >= 2
),
offers AS (
    SELECT id, split_part(field, '__', 1) AS measure,
        if(suffix(field, 'imperial'), 'imperial', 'earlier') AS source,
        CASE field WHEN 'weight__imperial' THEN 0.45359237::DOUBLE
            WHEN 'height__imperial' THEN 2.54::DOUBLE ELSE 1 END AS unit,
        list_min(numbers) * unit AS low, list_max(numbers) * unit AS high
    FROM confirmed JOIN silver_breeds USING (id) JOIN gold_breeds_excluded USING (id)
    WHERE if(field = 'life_span', low >= 1 AND high <= 25, low > 0)
        AND text = CASE field WHEN 'weight__imperial' THEN weight_imperial
            WHEN 'height__imperial' THEN height_imperial ELSE text END
        AND contains(exclusion_reasons::VARCHAR, measure)
    QUALIFY row_number() OVER (PARTITION BY id, measure ORDER BY source DESC, version DESC) = 1
)
SELECT
    excluded.id, excluded.breed_name,
    life.source AS life_span_source,
    coalesce(life.low::BIGINT, silver.life_span_min_years) AS life_span_min_years,
    coalesce(life.high::BIGINT, silver.life_span_max_years) AS life_span_max_years,
    weight.source AS weight_source,
    coalesce(weight.low, silver.weight_metric_min_kg) AS weight_metric_min_kg,
    coalesce(weight.high, silver.weight_metric_max_kg) AS weight_metric_max_kg,
    height.source AS height_source,
    coalesce(height.low, silver.height_metric_min_cm) AS height_metric_min_cm,
    coalesce(height.high, silver.height_metric_max_cm) AS height_metric_max_cm,
    [reason FOR reason IN exclusion_reasons
        IF (prefix(reason, life.measure) OR prefix(reason, weight.measure)
            OR prefix(reason, height.measure)) IS NOT TRUE] AS remaining_reasons,
    remaining_reasons = [] AS released
FROM gold_breeds_excluded AS excluded
JOIN silver_breeds AS silver ON silver.id IS NOT DISTINCT FROM excluded.id
LEFT JOIN offers AS life ON life.id = excluded.id AND life.measure = 'life_span'
LEFT JOIN offers AS weight ON weight.id = excluded.id AND weight.measure = 'weight'
LEFT JOIN offers AS height ON height.id = excluded.id AND height.measure = 'height'
