WITH RECURSIVE
${english_articles},
texts AS (SELECT text FROM english_articles),
${phrase_matches},
${word_tone},
chunks AS (SELECT DISTINCT article_id, len(ner_chunk) AS n_chunks FROM entity_annotations),
classes AS (SELECT DISTINCT article_id, len(class) AS n_classes FROM sentiment_annotations),
work AS (
    SELECT article_id, text, if(n_chunks IS NULL, coalesce(entities, []), NULL) AS found,
           coalesce(n_chunks, len(found)) > 0 AND coalesce(n_classes, 0) = 0 AS is_scored
    FROM english_articles LEFT JOIN entity_lists USING (text)
    LEFT JOIN chunks USING (article_id) LEFT JOIN classes USING (article_id)
),
scores AS (
    SELECT article_id, sentiment, positive, neutral, negative
    FROM work JOIN tone ON text IS NOT DISTINCT FROM toned_text WHERE is_scored
)
SELECT article_id, found AS entities, sentiment, positive, neutral, negative
FROM work LEFT JOIN scores USING (article_id)
WHERE found IS NOT NULL OR is_scored
