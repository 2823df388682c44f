WITH
${archive_articles}
SELECT grouping(entity_type, source_domain, month)::INT AS level, entity_type, source_domain, month,
       count(*) AS n_mentions, count(DISTINCT article) AS n_articles, avg(score) AS mean_score
FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM mentions)
WHERE entity IS NOT NULL AND score IS NOT NULL
GROUP BY CUBE (entity_type, source_domain, month)
HAVING count(*) > 0
