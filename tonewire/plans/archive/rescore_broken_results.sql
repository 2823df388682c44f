WITH
${audited_rows},
texts AS (SELECT DISTINCT * FROM audited WHERE finding <> 'ok'),
${word_tone}
SELECT text, source_domain, date_publish, language, finding,
       tone.positive, tone.neutral, tone.negative, tone.score,
       [[entry[1], entry[2], sentiment] FOR entry IN predicted_entity_and_sentiment]
           AS Predicted_Entity_and_Sentiment
FROM texts JOIN tone ON text = toned_text
