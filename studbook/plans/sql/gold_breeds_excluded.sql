SELECT id, breed_name, list_filter([
    if(temperament_list = [], 'empty temperament_list', NULL),
    if(life_span_min_years NOT BETWEEN 1 AND 25, 'life_span_min_years out of range', NULL),
    if(life_span_max_years NOT BETWEEN 1 AND 25, 'life_span_max_years out of range', NULL),
    if(weight_metric_min_kg <= 0, 'weight_metric_min_kg <= 0', NULL),
    if(weight_metric_max_kg <= 0, 'weight_metric_max_kg <= 0', NULL),
    if(height_metric_min_cm <= 0, 'height_metric_min_cm <= 0', NULL),
    if(height_metric_max_cm <= 0, 'height_metric_max_cm <= 0', NULL),
    -- Silver's bounds are sorted, so the three rules on inverted ranges cannot apply here.
    if(id IS DISTINCT FROM first(id) OVER (PARTITION BY breed_name ORDER BY id NULLS FIRST),
        'duplicate breed_name (kept one row, string-order tie-break on id)', NULL)
], lambda reason: reason IS NOT NULL) AS exclusion_reasons
FROM silver_breeds
QUALIFY exclusion_reasons <> []
