-- The outside entity model's chunks, once per article and as rows.
chunk_lists AS (SELECT DISTINCT ON (article_id) * FROM entity_annotations),
chunk_mentions AS (
    SELECT article_id, chunk.result AS name, chunk.metadata['entity'] AS entity_type
    FROM (SELECT article_id, unnest(ner_chunk) AS chunk FROM chunk_lists)
)
