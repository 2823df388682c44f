WITH
${english_articles},
${sentence_scores},
texts AS (SELECT text FROM english_articles),
${word_tone}
SELECT first_scores.sentiment AS model_label, tone.sentiment AS lexicon_label,
       count(*) AS n_articles,
       count(*) / sum(count(*)) OVER (PARTITION BY first_scores.sentiment) AS share
FROM english_articles
JOIN first_scores USING (article_id)
JOIN tone ON text IS NOT DISTINCT FROM toned_text
WHERE first_scores.sentiment IS NOT NULL
GROUP BY first_scores.sentiment, tone.sentiment
