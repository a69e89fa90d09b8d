SELECT nullif(COLUMNS(*), '') AS '\0'
FROM (
    SELECT
        id, name, breed_group, bred_for, temperament, life_span,
        weight__imperial AS weight_imperial, weight__metric AS weight_metric,
        height__imperial AS height_imperial, height__metric AS height_metric,
        image__url AS image_url
    FROM stream_load_payloads
)
