SELECT row_number() OVER (ORDER BY date_crawled, article_id) AS row_index,
       article_id, date_crawled, title
FROM articles
