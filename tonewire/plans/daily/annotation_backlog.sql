WITH
${english_articles},
chunks AS (SELECT DISTINCT article_id, len(ner_chunk) AS n_chunks FROM entity_annotations),
classes AS (SELECT DISTINCT article_id, len(class) AS n_classes FROM sentiment_annotations),
flagged AS (
    SELECT article_id, date_crawled, n_chunks IS NULL AS needs_entities,
           coalesce(n_chunks, 0) > 0 AND coalesce(n_classes, 0) = 0 AS needs_sentiment
    FROM english_articles LEFT JOIN chunks USING (article_id) LEFT JOIN classes USING (article_id)
)
SELECT * FROM flagged WHERE needs_entities OR needs_sentiment
