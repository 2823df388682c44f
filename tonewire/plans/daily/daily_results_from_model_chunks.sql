WITH
${english_articles},
${chunk_mentions},
${sentence_scores}
SELECT article_id, text, source_domain, date_publish, language, positive, neutral, negative, score,
       [[chunk.result, chunk.metadata['entity'], sentiment] FOR chunk IN ner_chunk]
           AS Predicted_Entity_and_Sentiment
FROM english_rows JOIN chunk_lists USING (article_id) LEFT JOIN first_scores USING (article_id)
WHERE date_crawled = DATE '2022-04-26' AND len(ner_chunk) > 0
