WITH RECURSIVE
titles AS (
    SELECT DISTINCT article_id,
           regexp_extract_all(coalesce(title, ''), '[^\p{L}\p{N}]*[\p{L}\p{N}]+') AS parts
    FROM articles
),
texts AS (
    SELECT article_id, coalesce(array_to_string(parts[1:512], ''), '') AS text,
           regexp_extract_all(text, '[\p{L}\p{N}]+') AS words, len(parts) > 512 AS truncated
    FROM titles
),
${phrase_matches},
marks AS (
    SELECT text, first_token, entity_type, unnest(range(first_token, last_token + 1)) AS position
    FROM matches
),
tag_lists AS (
    SELECT article_id,
           list(coalesce(if(position = first_token, 'B-', 'I-') || entity_type, 'O')
                ORDER BY position) AS tags
    FROM (SELECT article_id, text, unnest(range(len(words))) AS position FROM texts)
    LEFT JOIN marks USING (text, position)
    GROUP BY article_id
)
SELECT article_id, words, coalesce(tags, []) AS tags, truncated
FROM texts LEFT JOIN tag_lists USING (article_id)
