SELECT *
FROM (
    SELECT count(DISTINCT breed_id) AS attr_breeds FROM gold_breed_attributes
) POSITIONAL JOIN (
    SELECT count(*) AS gold_breeds_count FROM gold_breeds
)
WHERE attr_breeds <> gold_breeds_count
