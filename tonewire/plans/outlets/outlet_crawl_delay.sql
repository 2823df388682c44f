WITH delays AS (
    SELECT DISTINCT article_id, source_domain,
           (date_crawled - timezone('UTC', date_publish)::DATE)::INT AS delay
    FROM articles
),
outlets AS (
    SELECT source_domain, count(*) AS n_articles, count(*) FILTER (delay IS NULL) AS n_undated,
           count(*) FILTER (delay < 0) AS n_future,
           list(delay ORDER BY delay) FILTER (delay >= 0) AS sorted
    FROM delays GROUP BY source_domain
)
SELECT * EXCLUDE (sorted), sorted[(len(sorted) + 1) // 2] AS median_delay,
       sorted[(9 * len(sorted) + 9) // 10] AS p90_delay, sorted[-1] AS max_delay
FROM outlets
