SELECT
    fetch_id, load_id,
    (generate_subscripts(records, 1) - 1)::INT AS record_index,
    unnest(records) AS record
FROM judged_fetches
WHERE verdict = 'ok'
