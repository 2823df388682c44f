WITH
${archive_articles}
SELECT text, source_domain, date_publish, position, entity, entity_type, sentiment,
       stored_score AS score
FROM mentions
