WITH texts(id, breed_name, measure, imperial, metric, factor) AS (
    SELECT id, breed_name, 'weight', weight_imperial, weight_metric, 0.45359237e0 FROM silver_breeds
    UNION ALL
    SELECT id, breed_name, 'height', height_imperial, height_metric, 2.54e0 FROM silver_breeds
)
SELECT
    id, breed_name, measure,
    list_max(regexp_extract_all(imperial, '[0-9]+(\.[0-9]+)?')::DOUBLE[]) AS imperial_max,
    list_max(regexp_extract_all(metric, '[0-9]+(\.[0-9]+)?')::DOUBLE[]) AS metric_max,
    imperial_max * factor AS converted_max
FROM texts
WHERE abs(converted_max - metric_max) > 2 AND abs(converted_max - metric_max) > metric_max / 10
