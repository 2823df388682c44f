WITH
${english_articles},
${sentence_scores},
texts AS (SELECT text FROM english_rows),
${word_tone}
SELECT article_id, date_crawled, 'lexicon' AS model, sentiment
FROM english_rows JOIN tone ON text IS NOT DISTINCT FROM toned_text
WHERE date_crawled <> DATE '2022-04-26'
UNION ALL
SELECT article_id, date_crawled, 'outside', sentiment
FROM english_rows JOIN first_scores USING (article_id)
WHERE date_crawled = DATE '2022-04-26' AND sentiment IS NOT NULL
