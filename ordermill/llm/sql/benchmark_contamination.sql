-- Contamination by comparing every window of every item with every position of every document (DuckDB).
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), spans AS (
    SELECT DISTINCT least(len(words), 13) AS span FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, span, unnest(range(1, len(words) - span + 2)) AS start,
        unnest([array_to_string(words[i:i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS run
    FROM worded JOIN spans ON NOT is_item OR span = least(len(words), 13)
), hits AS (
    SELECT found.id AS doc_id, item.id::VARCHAR AS item_id, unnest(range(found.start, found.start + found.span)) AS word
    FROM runs AS found JOIN runs AS item USING (run)
    WHERE item.is_item AND NOT found.is_item
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN totals ON doc_id = id
WHERE NOT is_item
