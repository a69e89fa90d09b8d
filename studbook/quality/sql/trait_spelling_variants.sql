WITH uses AS (
    SELECT raw_row_id, id, regexp_replace(
        unnest(string_split(regexp_replace(temperament, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ', ')),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS spelling
    FROM breed_history
),
spellings AS (
    SELECT
        lower(spelling) AS trait, spelling,
        count(DISTINCT raw_row_id) AS num_rows, count(DISTINCT id) AS num_ids
    FROM uses
    GROUP BY spelling
)
SELECT *, rank() OVER (PARTITION BY trait ORDER BY num_ids DESC, spelling) = 1 AS preferred
FROM spellings
QUALIFY count(*) OVER (PARTITION BY trait) > 1
