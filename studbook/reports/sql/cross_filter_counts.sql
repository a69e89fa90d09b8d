SELECT
    filter_id,
    count(breed_id) AS num_rows,
    count(DISTINCT breed_id) AS num_breeds,
    count(DISTINCT breed_id) FILTER (wide.good_for_families) AS family_breeds,
    count(DISTINCT breed_id) FILTER (wide.good_for_apartments) AS apartment_breeds
FROM chart_filters AS chosen
LEFT JOIN gold_breed_attributes AS wide
    ON (coalesce(len(breed_groups), 0) = 0 OR list_contains(breed_groups, breed_group))
    AND (coalesce(len(traits), 0) = 0 OR list_contains(traits, trait))
    AND (coalesce(len(weight_classes), 0) = 0 OR list_contains(weight_classes, weight_class))
    AND (chosen.good_for_families = wide.good_for_families) IS NOT FALSE
    AND (chosen.good_for_apartments = wide.good_for_apartments) IS NOT FALSE
GROUP BY filter_id
