WITH mentions AS (
    SELECT
        keyword, breed_name,
        contains(lower(description), keyword) AS described,
        contains(lower(history), keyword) AS recounted,
        if(keyword = 'family', good_for_families, good_for_apartments) AS flagged
    FROM (VALUES ('family'), ('apartment')) AS keywords(keyword) LEFT JOIN silver_breeds ON true
)
SELECT
    keyword,
    count(*) FILTER (described) AS in_description,
    count(*) FILTER (recounted) AS in_history,
    count(*) FILTER (described OR recounted) AS in_either,
    count(*) FILTER ((described OR recounted) AND flagged) AS also_flagged,
    count(breed_name) AS num_breeds
FROM mentions
GROUP BY keyword
