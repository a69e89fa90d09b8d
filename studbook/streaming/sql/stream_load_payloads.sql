SELECT
    fetch_id, record_index, load_id,
    record ->> '$.id' AS id,
    record ->> '$.name' AS name,
    record ->> '$.breed_group' AS breed_group,
    record ->> '$.bred_for' AS bred_for,
    record ->> '$.species_id' AS species_id,
    record ->> '$.origin' AS origin,
    record ->> '$.country_code' AS country_code,
    record ->> '$.description' AS description,
    record ->> '$.history' AS history,
    record ->> '$.temperament' AS temperament,
    record ->> '$.life_span' AS life_span,
    record ->> '$.weight.imperial' AS weight__imperial,
    record ->> '$.weight.metric' AS weight__metric,
    record ->> '$.height.imperial' AS height__imperial,
    record ->> '$.height.metric' AS height__metric,
    record ->> '$.image.url' AS image__url,
    record ->> '$.perfect_for' AS perfect_for
FROM landed_records
