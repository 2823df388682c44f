WITH RECURSIVE
${english_articles},
texts AS (SELECT text FROM english_articles),
tagged AS (SELECT * FROM token_annotations),
${phrase_matches},
${tag_chunks},
${chunk_mentions},
votes AS (
    SELECT article_id, phrase AS entity, entity_type, 'dictionary' AS source
    FROM english_articles JOIN matches USING (text)
    UNION SELECT article_id, entity, entity_type, 'tags' FROM tag_chunks
    UNION SELECT article_id, name, entity_type, 'chunks' FROM chunk_mentions
          WHERE name IS NOT NULL AND entity_type IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY article_id, entity, entity_type) AS n_votes
    FROM votes WHERE article_id IN (SELECT article_id FROM english_articles)
)
SELECT article_id, entity,
       first(entity_type ORDER BY n_votes DESC, source != 'dictionary', entity_type) AS entity_type,
       count(DISTINCT source)::INT AS n_sources
FROM counted GROUP BY article_id, entity HAVING n_sources >= 2
