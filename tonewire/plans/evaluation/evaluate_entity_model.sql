WITH
marked AS (
    WITH tagged AS (SELECT * FROM tagged_headlines),
    ${tag_chunks}
    SELECT * EXCLUDE (entity), true AS is_true FROM tag_chunks
),
predicted AS (
    WITH tagged AS (SELECT * FROM token_annotations),
    ${tag_chunks}
    SELECT * EXCLUDE (entity), true AS is_predicted FROM tag_chunks
)
SELECT entity_type, count(is_true) AS n_true, count(is_predicted) AS n_predicted,
       count(is_true AND is_predicted) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS "precision", n_correct / nullif(n_true, 0) AS recall,
       2 * n_correct / nullif(n_true + n_predicted, 0) AS f1
FROM marked FULL JOIN predicted USING (article_id, first_token, last_token, entity_type)
WHERE article_id IN (SELECT article_id FROM tagged_headlines WHERE tokens IS NOT NULL)
  AND article_id IN (SELECT article_id FROM token_annotations WHERE tokens IS NOT NULL)
GROUP BY entity_type
