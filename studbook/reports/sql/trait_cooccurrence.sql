WITH bearers AS (SELECT *, count(*) OVER (PARTITION BY trait) AS breeds FROM gold_breed_temperaments)
SELECT
    a.trait AS trait_a, b.trait AS trait_b, count(*) AS num_breeds,
    a.breeds AS breeds_a, b.breeds AS breeds_b,
    count(*) * (SELECT count(*) FROM gold_breeds) / (a.breeds * b.breeds) AS lift
FROM bearers AS a JOIN bearers AS b ON a.breed_name = b.breed_name AND a.trait < b.trait
GROUP BY a.trait, b.trait, a.breeds, b.breeds
