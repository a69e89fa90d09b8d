"""DuckDB reference queries for validating the corpus jobs on small tables.

Each query reads the input tables by name and assumes their ids are unique and non-null.
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
owned AS (
    SELECT *,
        if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS owner
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(owner = page_id, 'response', 'revisit') AS record_type,
    nullif(owner, page_id) AS refers_to, NULL::VARCHAR AS problem
FROM owned
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true, item_id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents) AS t(is_item, id, text)
),
places AS (SELECT is_item, id, len(words) AS n, unnest(words) AS word,
    generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM places
),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item,
        unnest(range(doc.place, doc.place + len(item.run))) AS hit
    FROM runs AS doc JOIN runs AS item ON doc.word = item.word
    WHERE item.is_item AND NOT doc.is_item AND len(item.run) = least(item.n, 13)
        AND (item.n = 1 OR doc.run[2] = item.run[2]) AND doc.run[:len(item.run)] = item.run
),
found AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(found.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
"""

REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(nullif(text, ''), chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT doc_id, number, trim(line, E' \t\r\f' || chr(11)) AS bare FROM lines WHERE bare != ''
),
windows AS (
    SELECT *, list(bare) OVER (
        PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS passage
    FROM filled
),
later AS (
    SELECT *, len(passage) = 3
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, number) > 1 AS is_later
    FROM windows
),
covered AS (
    SELECT doc_id, number,
        bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY number ROWS 2 PRECEDING) AS is_covered
    FROM later
),
judged AS (
    SELECT *, coalesce(
        last_value(is_covered IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number)
        AND last_value(is_covered IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number DESC),
        false) AS removed
    FROM lines LEFT JOIN covered USING (doc_id, number)
),
runs AS (
    SELECT *,
        removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY number) AS opens
    FROM judged
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed_lines,
    count(*) FILTER (opens) AS n_spans,
    if(count(text) > 0,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), ''), NULL) AS text
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""

# The next two queries cover only the columns that do not depend on learned parameters.
BASE_QUALITY_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS run
    FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    FROM windows WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS t(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

MATCHED_URL_RULES_SQL = """
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
        ('net', '/es/'), ('net', '/fr/')
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON suffix('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""
