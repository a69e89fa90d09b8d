WITH texts(id, breed_name, measure, imperial_text, metric_text, factor) AS (
    SELECT id, breed_name, 'weight', weight_imperial, weight_metric, 0.45359237e0 FROM silver_breeds
    UNION ALL
    SELECT id, breed_name, 'height', height_imperial, height_metric, 2.54e0 FROM silver_breeds
),
parsed AS (
    SELECT
        *,
        list_sort(regexp_extract_all(imperial_text, '[0-9]+(\.[0-9]+)?')::DOUBLE[]) AS imperial,
        list_sort(regexp_extract_all(metric_text, '[0-9]+(\.[0-9]+)?')::DOUBLE[]) AS metric
    FROM texts
)
SELECT
    id, breed_name, measure, metric_text,
    CASE
        WHEN metric[1] IS NULL THEN 'missing'
        WHEN metric[1] = 0 THEN 'zero'
        WHEN abs(imperial[-1] * factor - metric[-1]) > greatest(2, metric[-1] / 10)
            AND abs(metric[-1] * factor - imperial[-1]) <= greatest(2, imperial[-1] / 10)
            THEN 'swapped' END AS problem,
    if(problem = 'swapped', imperial[1], imperial[1] * factor) AS proposed_min,
    if(problem = 'swapped', imperial[-1], imperial[-1] * factor) AS proposed_max
FROM parsed
WHERE problem IS NOT NULL AND imperial[1] > 0
