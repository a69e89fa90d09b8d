SELECT
    memberships.breed_group,
    rank() OVER (PARTITION BY memberships.breed_group
        ORDER BY life_span_avg_years DESC, life_span_max_years DESC, breed_name)::INT AS place,
    memberships.breed_id, breed_name, life_span_avg_years
FROM gold_breed_groups AS memberships JOIN gold_breeds USING (breed_name)
WHERE life_span_avg_years IS NOT NULL
QUALIFY place <= 3
