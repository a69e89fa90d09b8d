-- Each group text in the history with each of its parts, as written and as folded.
WITH marked AS (
    SELECT DISTINCT breed_group AS text, regexp_replace(breed_group, '(?i)[&/]|\band\b', '|', 'g') AS parts
    FROM breed_history
),
tokens AS (
    SELECT
        text,
        contains(parts, '|') AS is_compound,
        regexp_replace(unnest(string_split(parts, '|')), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS token
    FROM marked
)
SELECT DISTINCT *, coalesce(MAP {
    'Mixed breed': 'Mixed', 'Scent Hound': 'Scenthound', 'Spitz-type': 'Spitz', 'Primitive Types': 'Primitive'
}[token], token) AS canonical
FROM tokens
