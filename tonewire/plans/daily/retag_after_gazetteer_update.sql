WITH
${english_articles},
texts AS (SELECT text FROM english_articles),
earlier AS (SELECT * FROM gazetteer WHERE added_on IS NULL OR added_on < DATE '2022-04-01'),
new_lists AS (
    WITH RECURSIVE
    ${phrase_matches}
    SELECT * FROM entity_lists
),
old_lists AS (
    WITH RECURSIVE
    gazetteer AS (SELECT * FROM earlier),
    ${phrase_matches}
    SELECT * FROM entity_lists
)
SELECT article_id, coalesce(old_lists.entities, []) AS old_entities,
       coalesce(new_lists.entities, []) AS new_entities
FROM english_articles LEFT JOIN old_lists USING (text) LEFT JOIN new_lists USING (text)
WHERE old_entities <> new_entities
