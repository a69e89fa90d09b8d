WITH RECURSIVE held AS (
    SELECT *, unnest(temperament_list) AS trait FROM (SELECT *, count(*) OVER () AS total FROM gold_breeds)
),
frequent(traits, num_breeds, family_breeds) AS (
    SELECT []::VARCHAR[], 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT list_append(traits, trait), count(*), count(*) FILTER (good_for_families)
    FROM frequent JOIN held ON traits = [] OR (trait > traits[-1] AND traits <@ temperament_list)
    GROUP BY traits, trait, total
    HAVING count(*) >= 5 AND 50 * count(*) >= total
)
SELECT traits, len(traits)::INT AS num_traits, num_breeds, family_breeds FROM frequent WHERE traits <> []
