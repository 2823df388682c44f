WITH
${english_articles},
texts AS (SELECT text FROM english_rows),
${word_tone}
SELECT article_id, sentiment, positive, neutral, negative, score
FROM english_rows JOIN tone ON text IS NOT DISTINCT FROM toned_text
