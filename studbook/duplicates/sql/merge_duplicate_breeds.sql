SELECT
    name_key,
    first(id ORDER BY id NULLS FIRST) AS kept_id,
    first(breed_name ORDER BY id NULLS FIRST) AS breed_name,
    count(*) AS num_ids,
    any_value(COLUMNS('^(breed_group|origin|temperament|life_span|weight_metric|height_metric|image_url)$')
        ORDER BY id NULLS FIRST)
FROM plain_names
GROUP BY name_key
