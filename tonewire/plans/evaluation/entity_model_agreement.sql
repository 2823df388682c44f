WITH
${chunk_mentions},
tagged AS (SELECT * FROM token_annotations),
${tag_chunks},
members AS (
    SELECT article_id, name, entity_type, bool_or(by_chunks) AS in_chunks,
           bool_or(NOT by_chunks) AS in_tags
    FROM (SELECT article_id, name, entity_type, true AS by_chunks FROM chunk_mentions
          UNION ALL
          SELECT article_id, entity, entity_type, false FROM tag_chunks)
    WHERE name IS NOT NULL AND entity_type IS NOT NULL
      AND article_id IN (SELECT article_id FROM entity_annotations WHERE ner_chunk IS NOT NULL)
      AND article_id IN (SELECT article_id FROM token_annotations WHERE tokens IS NOT NULL)
    GROUP BY ALL
)
SELECT entity_type, count(*) FILTER (in_chunks AND in_tags) AS n_both,
       count(*) FILTER (NOT in_tags) AS n_chunks_only,
       count(*) FILTER (NOT in_chunks) AS n_tags_only, n_both / count(*) AS agreement
FROM members GROUP BY entity_type
