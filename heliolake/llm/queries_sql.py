"""Independent reference implementations of selected corpus queries in DuckDB SQL."""

BENCHMARK_OVERLAP = r"""
WITH worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(10, len(words)) AS size FROM worded WHERE side = 'item' AND len(words) > 0
), runs AS (
    SELECT side, id, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM worded, sizes
    WHERE side = 'document' OR size = least(10, len(words))
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.first, d.first + d.size)) AS place
    FROM runs d JOIN runs i ON d.run = i.run
    WHERE d.side = 'document' AND i.side = 'item'
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
), shingles AS (
    SELECT side, id, words::VARCHAR AS version, len(words) - width + 1 AS span,
           [array_to_string(words[i:i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)] AS spelled
    FROM worded, (SELECT DISTINCT least(5, size) AS width FROM sizes)
    WHERE side = 'document' OR width = least(5, len(words))
), matches AS (
    SELECT d.id, item, version, span, size, shingle, place
    FROM (SELECT id, unnest(spelled) AS shingle, generate_subscripts(spelled, 1) AS place
          FROM shingles WHERE side = 'document') d
    JOIN (SELECT id AS item, hash(version) AS version, span, list_unique(spelled) AS size,
                 unnest(list_distinct(spelled)) AS shingle
          FROM shingles WHERE side = 'item') USING (shingle)
), held AS (
    SELECT id, item
    FROM matches opening JOIN matches inside USING (id, item, version, size)
    WHERE inside.place - opening.place BETWEEN 0 AND opening.span - 1
    GROUP BY id, item, version, size, opening.place
    HAVING 5 * count(DISTINCT inside.shingle) >= 4 * size
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.id IS NOT NULL AS contaminated,
       (SELECT count(DISTINCT item) FROM held WHERE held.id = worded.id) AS n_contained
FROM worded LEFT JOIN found USING (id)
WHERE side = 'document'
"""
