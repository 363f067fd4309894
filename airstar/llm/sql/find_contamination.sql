WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
items AS (SELECT id AS item_id, words, least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0),
windows AS (
    SELECT item_id, unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM items
),
passages AS (
    SELECT id AS doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM split, (SELECT DISTINCT width FROM items) WHERE NOT is_item
),
covered AS (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM passages JOIN windows USING (phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM covered GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits ON id = doc_id WHERE NOT is_item
