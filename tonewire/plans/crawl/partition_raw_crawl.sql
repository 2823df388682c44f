SELECT date_crawled, language, count(*) AS n_rows, count(DISTINCT article_id) AS n_articles,
       count(*) FILTER (date_publish IS NULL) AS n_undated,
       count(*) FILTER (title IS NULL) AS n_untitled
FROM articles GROUP BY date_crawled, language
