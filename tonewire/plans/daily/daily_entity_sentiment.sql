WITH RECURSIVE
${dictionary_results}
SELECT * EXCLUDE (article_id, date_crawled) FROM results WHERE date_crawled = DATE '2022-04-26'
