-- The job's results for all English rows, with the gazetteer and the lexicon as models.
${english_articles},
texts AS (SELECT text FROM english_rows),
${phrase_matches},
${word_tone},
results AS (
    SELECT article_id, date_crawled, text, source_domain, date_publish, language,
           positive, neutral, negative, score,
           [list_append(entity, sentiment) FOR entity IN entities] AS Predicted_Entity_and_Sentiment
    FROM english_rows JOIN entity_lists USING (text) JOIN tone ON text = toned_text
)
