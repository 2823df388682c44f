WITH carried AS (
    SELECT DISTINCT article_id, source_domain,
           coalesce(date_publish, timezone('UTC', date_crawled::TIMESTAMP)) AS seen,
           array_to_string(
               [lower(token) FOR token IN regexp_extract_all(title, '[\p{L}\p{N}]+')], ' '
           ) AS story
    FROM articles WHERE source_domain IS NOT NULL
)
SELECT story, count(DISTINCT source_domain) AS n_outlets, count(*) AS n_articles,
       min(seen) AS first_seen, max(seen) AS last_seen,
       first(source_domain ORDER BY seen, article_id) AS first_outlet
FROM carried WHERE story <> '' GROUP BY story HAVING n_outlets >= 2
