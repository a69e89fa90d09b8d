SELECT
    breed_id, breeds.breed_name, memberships.breed_group, trait, weight_class, species_id,
    COLUMNS('_(years|kg|cm)$'), good_for_families, good_for_apartments, image_url
FROM classed_breeds AS breeds
JOIN gold_breed_groups AS memberships USING (breed_id)
JOIN gold_breed_temperaments USING (breed_id)
