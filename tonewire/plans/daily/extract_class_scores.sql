WITH
${sentence_scores},
joined AS (
    SELECT article_id, coalesce(string_agg(sentiment, '' ORDER BY position), '') AS joined_labels
    FROM sentence_scores GROUP BY article_id
)
SELECT * FROM sentence_scores JOIN joined USING (article_id)
