SELECT
    trait,
    count(*) AS num_breeds,
    count(*) FILTER (good_for_families) AS family_breeds,
    family_breeds / num_breeds / (SELECT nullif(avg(good_for_families::INT), 0) FROM gold_breeds) AS lift
FROM (SELECT good_for_families, unnest(temperament_list) AS trait FROM gold_breeds)
GROUP BY trait
