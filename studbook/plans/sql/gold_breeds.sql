SELECT
    id AS breed_id, breed_name, breed_group, species_id, COLUMNS('_(years|kg|cm)$'),
    temperament_list, good_for_families, good_for_apartments, image_url
FROM silver_breeds AS silver
ANTI JOIN gold_breeds_excluded AS excluded ON silver.id IS NOT DISTINCT FROM excluded.id
