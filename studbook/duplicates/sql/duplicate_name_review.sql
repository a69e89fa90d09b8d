WITH ranked AS (
    SELECT
        id, breed_name,
        count(*) OVER (PARTITION BY breed_name) AS num_ids,
        row_number() OVER claims AS name_rank,
        first(id) OVER claims AS first_id,
        list_distinct(regexp_extract_all(lower(description), '\pL+')) AS own,
        list_distinct(regexp_extract_all(lower(first(description) OVER claims), '\pL+')) AS theirs
    FROM silver_breeds
    WINDOW claims AS (PARTITION BY breed_name ORDER BY id NULLS FIRST)
)
SELECT
    * EXCLUDE (own, theirs),
    if(len(own) * len(theirs) > 0,
        len(list_intersect(own, theirs)) / list_unique(own || theirs), NULL) AS similarity
FROM ranked
WHERE num_ids > 1
