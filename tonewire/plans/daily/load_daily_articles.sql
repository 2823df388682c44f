WITH
${english_articles}
SELECT * FROM english_rows WHERE date_crawled = DATE '2022-04-26'
