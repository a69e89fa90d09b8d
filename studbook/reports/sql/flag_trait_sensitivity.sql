WITH lists(flag, role, members) AS (
    VALUES
        ('good_for_families', 'any_of', ['affectionate', 'friendly', 'gentle', 'playful', 'devoted',
            'patient', 'docile', 'good-natured', 'sweet-tempered', 'calm']),
        ('good_for_apartments', 'any_of', ['calm', 'docile', 'adaptable', 'gentle', 'easygoing']),
        ('good_for_apartments', 'none_of', ['energetic', 'athletic', 'work-focused'])
)
SELECT
    flag, role, trait,
    count(breed_name) AS num_breeds,
    count(*) FILTER (list_intersect(temperament_list, members) = [trait] AND CASE
        WHEN flag = 'good_for_families' THEN true
        WHEN role = 'any_of' THEN good_for_apartments
        ELSE weight_metric_max_kg <= 25
            AND temperament_list && ['calm', 'docile', 'adaptable', 'gentle', 'easygoing'] END
    ) AS flipped_breeds
FROM (SELECT *, unnest(members) AS trait FROM lists)
LEFT JOIN gold_breeds ON list_contains(temperament_list, trait)
GROUP BY ALL
