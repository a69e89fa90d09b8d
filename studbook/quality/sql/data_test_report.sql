WITH relations(relation, model, required, distinctive) AS (
    VALUES
        ('raw', 'breed_history', ['name'], []),
        ('silver', 'silver_breeds', ['id', 'breed_name', 'breed_group', 'species_id', 'image_url'],
            ['id', 'breed_name']),
        ('gold', 'gold_breeds', ['breed_id', 'breed_name'], ['breed_id', 'breed_name']),
        ('excluded', 'gold_breeds_excluded', ['id', 'exclusion_reasons'], ['id']),
        ('groups', 'gold_breed_groups', ['breed_id', 'breed_name', 'breed_group'], []),
        ('temperaments', 'gold_breed_temperaments', ['breed_id', 'breed_name', 'trait'], []),
        ('attributes', 'gold_breed_attributes',
            ['breed_id', 'breed_name', 'breed_group', 'trait', 'weight_class'], []),
        ('summary', 'gold_weight_class_summary', ['weight_class', 'num_breeds', 'avg_life_span_years'], [])
),
accounted AS (SELECT breed_id AS id FROM gold_breeds UNION ALL SELECT id FROM gold_breeds_excluded),
outcomes(relation, test, subject, violations) AS (
    SELECT relation, 'not_null', subject, (
        SELECT coalesce(sum(num_rows), 0)::BIGINT FROM check_not_null AS found
        WHERE found.relation = model AND column_name = subject)
    FROM (SELECT *, unnest(required) AS subject FROM relations)
    UNION ALL
    SELECT relation, 'unique', subject, (
        SELECT count(*) FROM check_unique AS found WHERE found.relation = model AND column_name = subject)
    FROM (SELECT *, unnest(distinctive) AS subject FROM relations)
    UNION ALL
    SELECT 'silver', 'accepted_values', 'good_for_families', count(*)
    FROM silver_breeds WHERE good_for_families NOT IN (true, false)
    UNION ALL
    SELECT 'silver', 'accepted_values', 'good_for_apartments', count(*)
    FROM silver_breeds WHERE good_for_apartments NOT IN (true, false)
    UNION ALL
    SELECT 'summary', 'accepted_values', 'weight_class', count(*)
    FROM gold_weight_class_summary
    WHERE weight_class
        NOT IN ('Small (<=10kg)', 'Medium (10-25kg)', 'Large (25-45kg)', 'Giant (>45kg)', 'Unknown')
    UNION ALL
    SELECT 'gold', 'relationships', 'breed_id', count(breed_id)
    FROM gold_breeds ANTI JOIN silver_breeds ON breed_id = id
    UNION ALL SELECT 'silver', 'assert', 'check_body_size', count(*) FROM check_body_size
    UNION ALL SELECT 'silver', 'assert', 'check_life_span', count(*) FROM check_life_span
    UNION ALL SELECT 'silver', 'assert', 'check_temperament_not_empty', count(*)
        FROM check_temperament_not_empty
    UNION ALL SELECT 'attributes', 'assert', 'check_attribute_breed_count', count(*)
        FROM check_attribute_breed_count
    UNION ALL
    SELECT 'gold', 'assert', 'accounted', count(*)
    FROM silver_breeds AS silver WHERE (SELECT count(*) FROM accounted WHERE accounted.id = silver.id) <> 1
)
SELECT *, CASE
    WHEN violations = 0 THEN 'pass'
    WHEN (relation, test, subject) = ('silver', 'unique', 'breed_name') THEN 'warn'
    ELSE 'error' END AS status
FROM outcomes
