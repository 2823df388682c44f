WITH RECURSIVE
${english_articles},
texts AS (
    SELECT article_id, unnest(regexp_split_to_array(maintext, '[.!?][ \n]')) AS text
    FROM english_articles
),
${phrase_matches},
${word_tone}
SELECT article_id, phrase AS entity, count(*) AS n_sentences,
       (sum(p) - sum(n)) / (sum(p) + sum(n) + 3) AS score,
       CASE WHEN sum(p) > sum(n) THEN 'positive' WHEN sum(n) > sum(p) THEN 'negative'
            ELSE 'neutral' END AS sentiment
FROM texts
JOIN (SELECT DISTINCT text, phrase FROM matches) USING (text)
JOIN tone ON text = toned_text
GROUP BY article_id, phrase
