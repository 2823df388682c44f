WITH RECURSIVE
texts AS (
    SELECT *, array_to_string([token.word FOR token IN tokens], ' ') AS text
    FROM tagged_headlines WHERE fold = 0
),
tagged AS (SELECT * FROM texts),
${tag_chunks},
${phrase_matches},
marked AS (SELECT DISTINCT article_id, entity, entity_type, true AS is_true FROM tag_chunks),
predicted AS (
    SELECT DISTINCT article_id, phrase AS entity, entity_type, true AS is_predicted
    FROM texts JOIN matches USING (text)
)
SELECT 'gazetteer' AS model, entity_type, count(is_true) AS n_true,
       count(is_predicted) AS n_predicted, count(is_true AND is_predicted) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS "precision", n_correct / nullif(n_true, 0) AS recall,
       2 * n_correct / nullif(n_true + n_predicted, 0) AS f1
FROM marked FULL JOIN predicted USING (article_id, entity, entity_type)
GROUP BY entity_type
