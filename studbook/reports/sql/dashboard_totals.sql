SELECT
    breed_group, trait, weight_class,
    count(DISTINCT breed_id) AS num_breeds,
    count(DISTINCT breed_id) FILTER (good_for_families) AS family_breeds,
    count(DISTINCT breed_id) FILTER (good_for_apartments) AS apartment_breeds
FROM gold_breed_attributes
GROUP BY CUBE (breed_group, trait, weight_class)
HAVING num_breeds > 0
