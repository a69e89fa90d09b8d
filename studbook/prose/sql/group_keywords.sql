WITH words AS (
    SELECT breed_name, word, count(*) OVER (PARTITION BY word) AS all_breeds
    FROM (
        SELECT DISTINCT breed_name, unnest(regexp_extract_all(lower(text), '\pL+')) AS word
        FROM (
            SELECT breed_name, unnest([description, history]) AS text
            FROM silver_breeds SEMI JOIN gold_breeds ON id IS NOT DISTINCT FROM breed_id
        )
    )
),
scored AS (
    SELECT
        breed_group, word, count(*) AS group_breeds, all_breeds,
        count(*) * ln((SELECT count(*) FROM gold_breeds) / all_breeds) AS score
    FROM gold_breed_groups JOIN words USING (breed_name)
    GROUP BY breed_group, word, all_breeds
)
SELECT breed_group, rank() OVER (PARTITION BY breed_group ORDER BY score DESC, word)::INT AS place,
    * EXCLUDE (breed_group)
FROM scored
QUALIFY place <= 10
