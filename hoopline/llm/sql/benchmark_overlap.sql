WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id, size, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda start: array_to_string(words[start:start + size - 1], ' '))) AS phrase
    FROM (SELECT *, least(len(words), 10) AS size FROM split WHERE side = 'item')
    WHERE size > 0
), document_windows AS (
    SELECT id, unnest(starts) AS start, unnest(list_transform(
        starts, lambda start: array_to_string(words[start:start + size - 1], ' '))) AS phrase
    FROM (
        SELECT *, range(1, len(words) - size + 2) AS starts
        FROM split JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words)
        WHERE side = 'document')
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + i.size)) AS word
        FROM document_windows d JOIN item_windows i USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE side = 'document'
