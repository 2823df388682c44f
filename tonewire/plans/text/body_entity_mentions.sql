WITH RECURSIVE
${english_articles},
texts AS (SELECT text FROM english_articles UNION SELECT maintext FROM english_articles),
${phrase_matches},
in_titles AS (
    SELECT DISTINCT article_id, phrase, true AS named
    FROM english_articles JOIN matches USING (text)
)
SELECT article_id, phrase AS entity, entity_type, count(*) AS n_mentions,
       min(first_token)::INT AS first_token,
       count(*) FILTER (first_token >= 512) AS n_beyond_limit, count(named) > 0 AS in_title
FROM english_articles
JOIN matches ON maintext = matches.text
LEFT JOIN in_titles USING (article_id, phrase)
GROUP BY article_id, phrase, entity_type
