SELECT *, coalesce(
    ['Small (<=10kg)', 'Medium (10-25kg)', 'Large (25-45kg)', 'Giant (>45kg)'][
        1 + (weight_metric_max_kg > 10)::INT + (weight_metric_max_kg > 25)::INT
        + (weight_metric_max_kg > 45)::INT],
    'Unknown') AS weight_class
FROM gold_breeds
