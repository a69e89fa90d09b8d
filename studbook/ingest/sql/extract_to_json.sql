SELECT
    id, name, breed_group, bred_for, species_id, origin, country_code, description, history,
    perfect_for, temperament, life_span,
    if(json_type(record, '$.weight') = 'OBJECT',
        struct_pack(imperial := weight__imperial, metric := weight__metric), NULL) AS weight,
    if(json_type(record, '$.height') = 'OBJECT',
        struct_pack(imperial := height__imperial, metric := height__metric), NULL) AS height,
    if(json_type(record, '$.image') = 'OBJECT', struct_pack(url := image__url), NULL) AS image
FROM landed_records JOIN stream_load_payloads USING (fetch_id, record_index)
