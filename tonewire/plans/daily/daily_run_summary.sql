WITH RECURSIVE
${english_articles},
texts AS (SELECT text FROM english_rows),
${phrase_matches},
${word_tone},
analysed AS (SELECT * FROM entity_lists JOIN tone ON text = toned_text)
SELECT date_crawled, count(*) AS n_loaded, count(entities) AS n_kept,
       coalesce(sum(len(entities)), 0)::BIGINT AS n_entities,
       count(*) FILTER (p > n) AS n_positive, count(*) FILTER (p = n) AS n_neutral,
       count(*) FILTER (p < n) AS n_negative, avg(score) AS mean_score,
       n_kept / n_loaded AS kept_share
FROM english_rows LEFT JOIN analysed USING (text)
GROUP BY date_crawled
