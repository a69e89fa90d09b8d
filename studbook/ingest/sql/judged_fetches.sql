WITH fetches AS (
    SELECT *, count(*) AS deliveries, if(json_valid(body), body, 'null')::JSON AS document
    FROM breed_payloads
    GROUP BY ALL
)
SELECT fetch_id, load_id, deliveries, json_extract(document, '$[*]') AS records, CASE
    WHEN http_status IS NULL THEN 'no_response'
    WHEN http_status >= 400 THEN 'http_error'
    WHEN json_type(document) = 'ARRAY' AND json_type(document, '$[*]') <@ ['OBJECT'] THEN 'ok'
    ELSE 'bad_body' END AS verdict
FROM fetches
