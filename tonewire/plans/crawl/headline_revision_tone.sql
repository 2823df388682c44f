WITH
${english_articles},
texts AS (SELECT text FROM english_articles),
${word_tone},
fetches AS (
    SELECT article_id, url, lag(article_id) OVER page AS previous_id,
           lag(text) OVER page AS old_title, text AS new_title
    FROM english_articles WHERE url IS NOT NULL AND text IS NOT NULL
    WINDOW page AS (PARTITION BY url ORDER BY date_crawled, article_id)
)
SELECT fetches.*, earlier.sentiment AS old_sentiment, later.sentiment AS new_sentiment,
       earlier.sentiment <> later.sentiment AS tone_changed
FROM fetches
JOIN tone earlier ON old_title = earlier.toned_text
JOIN tone later ON new_title = later.toned_text
WHERE old_title <> new_title
