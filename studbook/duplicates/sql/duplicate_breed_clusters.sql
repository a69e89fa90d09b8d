WITH RECURSIVE marks AS (
    SELECT id, unnest(['i' || id, 'n' || nullif(name_key, ''), 'p' || nullif(image_url, '')]) AS mark
    FROM plain_names
    WHERE id IS NOT NULL
),
links AS (SELECT DISTINCT a.id, b.id AS other FROM marks AS a JOIN marks AS b USING (mark)),
reachable(id, other) AS (
    SELECT id, other FROM links
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY id
