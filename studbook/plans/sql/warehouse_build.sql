WITH sizes(model, num_rows, num_ids) AS (
    SELECT 'bronze_breeds', count(*), count(DISTINCT id) FROM breed_history
    UNION ALL SELECT 'silver_breeds', count(*), count(DISTINCT id) FROM silver_breeds
    UNION ALL SELECT 'gold_breeds', count(*), count(DISTINCT breed_id) FROM gold_breeds
    UNION ALL SELECT 'gold_breeds_excluded', count(*), count(DISTINCT id) FROM gold_breeds_excluded
    UNION ALL SELECT 'gold_breed_groups', count(*), count(DISTINCT breed_id) FROM gold_breed_groups
    UNION ALL SELECT 'gold_breed_temperaments', count(*), count(DISTINCT breed_id)
        FROM gold_breed_temperaments
    UNION ALL SELECT 'gold_breed_attributes', count(*), count(DISTINCT breed_id) FROM gold_breed_attributes
    UNION ALL SELECT 'gold_weight_class_summary', count(*), NULL FROM gold_weight_class_summary
)
SELECT
    model,
    'dog_breeds_' || split_part(model, '_', 1) || '_dev' AS namespace,
    if(model LIKE 'gold%', 'table', 'view') AS materialization,
    num_rows,
    num_ids
FROM sizes
