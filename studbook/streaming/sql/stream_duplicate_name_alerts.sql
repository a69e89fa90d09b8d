SELECT name, count(*) AS num_ids, min(id) AS least_id, list(since ORDER BY since)[2] AS since_load_id
FROM (SELECT name, id, min(load_id) AS since FROM breed_history GROUP BY ALL)
WHERE name IS NOT NULL AND id IS NOT NULL
GROUP BY name
HAVING num_ids > 1
