WITH used(column_name, value) AS (
    SELECT 'species_id', species_id FROM silver_breeds
    UNION ALL SELECT 'country_code', country_code FROM silver_breeds
    UNION ALL SELECT 'breed_group', breed_group FROM gold_breed_groups
    UNION ALL SELECT 'trait', trait FROM gold_breed_temperaments
    UNION ALL SELECT 'weight_class', weight_class FROM gold_weight_class_summary
)
SELECT column_name, value, count(*) AS num_rows
FROM used
ANTI JOIN allowed_values AS allowed ON (allowed.column_name = used.column_name AND allowed_value = value)
WHERE value IS NOT NULL
GROUP BY ALL
