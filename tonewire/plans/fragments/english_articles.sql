-- English rows with the title as text and a publish time, first with repeats and then without.
english_rows AS (
    SELECT article_id, url, title AS text, maintext, source_domain,
           coalesce(date_publish, timezone('UTC', date_crawled::TIMESTAMP)) AS date_publish,
           date_crawled, language
    FROM articles WHERE language = 'en'
),
english_articles AS (SELECT DISTINCT * FROM english_rows)
