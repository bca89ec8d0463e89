-- Every window of every benchmark item, tried at every word of every document.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), runs AS (
    SELECT is_item, id, position, n_words, list(word) OVER (
        PARTITION BY is_item, id ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
                 unnest(range(len(words))) AS position FROM texts)
), item_windows AS (
    SELECT id AS item_id, len(run) AS width, array_to_string(run, ' ') AS phrase
    FROM runs WHERE is_item AND len(run) = least(n_words, 10)
), document_windows AS (
    SELECT id, position, array_to_string(run[1:width], ' ') AS phrase
    FROM runs JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(run)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(position, position + width)) AS word
          FROM document_windows JOIN item_windows USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
