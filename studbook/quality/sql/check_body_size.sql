SELECT id, breed_name, COLUMNS('^(weight|height)_metric(_min_..|_max_..)?$')
FROM silver_breeds
WHERE least(weight_metric_min_kg, height_metric_min_cm) <= 0
