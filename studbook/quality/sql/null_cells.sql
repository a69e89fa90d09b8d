-- Every cell under a not-null test, and whether it is null.
WITH cells(relation, row_label, cell) AS (
    SELECT 'breed_history', raw_row_id, to_json(struct_pack(name)) FROM breed_history
    UNION ALL
    SELECT 'silver_breeds', breed_name,
        to_json(struct_pack(id, breed_name, breed_group, species_id, image_url))
    FROM silver_breeds
    UNION ALL
    SELECT 'gold_breeds', breed_name, to_json(struct_pack(breed_id, breed_name)) FROM gold_breeds
    UNION ALL
    SELECT 'gold_breeds_excluded', breed_name, to_json(struct_pack(id, exclusion_reasons))
    FROM gold_breeds_excluded
    UNION ALL
    SELECT 'gold_breed_groups', breed_name, to_json(bridge) FROM gold_breed_groups AS bridge
    UNION ALL
    SELECT 'gold_breed_temperaments', breed_name, to_json(bridge) FROM gold_breed_temperaments AS bridge
    UNION ALL
    SELECT 'gold_breed_attributes', breed_name,
        to_json(struct_pack(breed_id, breed_name, breed_group, trait, weight_class))
    FROM gold_breed_attributes
    UNION ALL
    SELECT 'gold_weight_class_summary', weight_class,
        to_json(struct_pack(weight_class, num_breeds, avg_life_span_years))
    FROM gold_weight_class_summary
)
SELECT relation, column_name, row_label, (cell ->> column_name) IS NULL AS is_null
FROM (SELECT *, unnest(json_keys(cell)) AS column_name FROM cells)
