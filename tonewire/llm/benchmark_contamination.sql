WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS n FROM split WHERE kind = 'item' AND len(words) > 0
), windows AS (
    SELECT kind, id, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM split JOIN lengths ON kind = 'document' OR n = least(len(words), 13)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS word
    FROM windows d JOIN windows i USING (phrase)
    WHERE d.kind = 'document' AND i.kind = 'item'
), counted AS (
    SELECT id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hit >= len(words), false) AS contaminated
FROM split LEFT JOIN counted USING (id)
WHERE kind = 'document'
