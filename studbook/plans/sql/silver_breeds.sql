WITH latest AS (
    SELECT * FROM stream_current_state WHERE name IS NOT NULL
    UNION ALL BY NAME
    SELECT NULL::VARCHAR AS perfect_for WHERE false
),
listed AS (
    SELECT
        *,
        coalesce(list_sort(list_distinct([
            lower(regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            FOR item IN string_split(
                regexp_replace(temperament, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ', ')
        ])), []) AS traits,
        regexp_extract_all(life_span, '[0-9]+(\.[0-9]+)?')::DOUBLE[] AS years,
        regexp_extract_all(weight__metric, '[0-9]+(\.[0-9]+)?')::DOUBLE[] AS kg,
        regexp_extract_all(height__metric, '[0-9]+(\.[0-9]+)?')::DOUBLE[] AS cm
    FROM latest
)
SELECT
    id, name AS breed_name, breed_group, species_id, origin, country_code, description, history,
    perfect_for, temperament, traits AS temperament_list, life_span,
    try_cast(round(list_min(years)) AS BIGINT) AS life_span_min_years,
    try_cast(round(list_max(years)) AS BIGINT) AS life_span_max_years,
    round((life_span_min_years::DOUBLE + life_span_max_years) / 2 * 10) / 10 AS life_span_avg_years,
    weight__imperial AS weight_imperial, weight__metric AS weight_metric,
    list_min(kg) AS weight_metric_min_kg, list_max(kg) AS weight_metric_max_kg,
    round((list_min(kg) + list_max(kg)) / 2 * 10) / 10 AS weight_metric_avg_kg,
    height__imperial AS height_imperial, height__metric AS height_metric,
    list_min(cm) AS height_metric_min_cm, list_max(cm) AS height_metric_max_cm,
    image__url AS image_url, load_id, raw_row_id,
    traits && ['affectionate', 'friendly', 'gentle', 'playful', 'devoted', 'patient', 'docile',
        'good-natured', 'sweet-tempered', 'calm'] AS good_for_families,
    traits && ['calm', 'docile', 'adaptable', 'gentle', 'easygoing']
        AND NOT traits && ['energetic', 'athletic', 'work-focused']
        AND (list_max(kg) <= 25) IS TRUE AS good_for_apartments
FROM listed
