WITH counted AS (
    SELECT article_id, source_domain, date_publish, date_crawled,
           coalesce(len(regexp_extract_all(title, '[\p{L}\p{N}]+')), 0) AS n_tokens,
           count(*) AS n_copies
    FROM articles GROUP BY ALL
)
SELECT article_id, n_copies,
       [problem FOR problem IN [
           CASE WHEN n_tokens = 0 THEN 'no_title' END,
           CASE WHEN n_tokens > 512 THEN 'too_long' END,
           CASE WHEN coalesce(source_domain, '') = '' THEN 'no_source' END,
           CASE WHEN timezone('UTC', date_publish)::DATE > date_crawled THEN 'future_date' END
       ] IF problem IS NOT NULL] AS problems,
       len(problems) = 0 AS valid
FROM counted
