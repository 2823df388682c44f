WITH RECURSIVE
${english_articles},
texts AS (SELECT text FROM english_articles),
${phrase_matches},
${word_tone}
SELECT source_domain, count(*) AS n_articles, count(entities) AS n_with_entity,
       count(entities) FILTER (p > n) AS n_positive, count(entities) FILTER (n > p) AS n_negative,
       (n_positive - n_negative) / nullif(n_with_entity, 0) AS net_tone
FROM english_articles LEFT JOIN entity_lists USING (text) LEFT JOIN tone ON text = toned_text
GROUP BY source_domain
