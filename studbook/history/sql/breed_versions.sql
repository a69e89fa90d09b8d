WITH starts AS (
    SELECT *, [name, breed_group, temperament, life_span, weight__metric] AS state
    FROM state_as_of_load
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY load_id)
)
SELECT
    id, (row_number() OVER breed)::INT AS version_no, load_id AS valid_from,
    lead(load_id) OVER breed AS valid_to, valid_to IS NULL AS is_current,
    name, breed_group, temperament, life_span, weight__metric
FROM starts
WINDOW breed AS (PARTITION BY id ORDER BY load_id)
