WITH RECURSIVE
texts AS (SELECT title AS text FROM articles),
${phrase_matches}
SELECT article_id, title AS text, source_domain,
       coalesce(date_publish, timezone('UTC', date_crawled::TIMESTAMP)) AS date_publish,
       language, coalesce(entities, []) AS entities
FROM articles LEFT JOIN entity_lists ON title = entity_lists.text
