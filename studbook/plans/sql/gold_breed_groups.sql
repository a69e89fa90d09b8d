SELECT DISTINCT breed_id, breed_name, canonical AS breed_group
FROM gold_breeds AS breeds JOIN group_text_parts AS parts ON parts.text = breeds.breed_group
