WITH
${english_articles},
${sentence_scores},
tagged AS (SELECT * FROM token_annotations),
${tag_chunks},
entity_lists AS (
    SELECT article_id, list([entity, entity_type] ORDER BY first_token) AS entities
    FROM tag_chunks GROUP BY article_id
)
SELECT article_id, text, source_domain, date_publish, language, positive, neutral, negative, score,
       [list_append(entity, sentiment) FOR entity IN entities] AS Predicted_Entity_and_Sentiment
FROM english_rows JOIN entity_lists USING (article_id) LEFT JOIN first_scores USING (article_id)
