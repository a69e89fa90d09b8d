SELECT id, breed_name, life_span, life_span_min_years, life_span_max_years
FROM silver_breeds
WHERE list_bool_or([years NOT BETWEEN 1 AND 25 FOR years IN [life_span_min_years, life_span_max_years]])
