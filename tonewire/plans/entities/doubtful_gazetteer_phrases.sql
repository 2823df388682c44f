WITH RECURSIVE
${english_articles},
${chunk_mentions},
texts AS (SELECT text FROM english_articles),
${phrase_matches},
checked AS (
    SELECT DISTINCT article_id, phrase, entity_type,
           list_contains([chunk.result FOR chunk IN ner_chunk], phrase) AS confirmed
    FROM english_articles JOIN matches USING (text) JOIN chunk_lists USING (article_id)
    WHERE ner_chunk IS NOT NULL
)
SELECT phrase, entity_type, count(*) AS n_articles, count(*) FILTER (confirmed) AS n_confirmed,
       n_confirmed / n_articles AS share
FROM checked GROUP BY phrase, entity_type HAVING n_articles >= 2 AND share < 0.5
