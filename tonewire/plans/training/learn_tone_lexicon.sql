WITH
headlines AS (SELECT * FROM labeled_headlines WHERE label IN ('positive', 'negative')),
terms AS (
    SELECT term, count(DISTINCT article_id) FILTER (label = 'positive') AS n_positive,
           count(DISTINCT article_id) FILTER (label = 'negative') AS n_negative
    FROM (SELECT article_id, label, lower(unnest(regexp_extract_all(text, '[\p{L}\p{N}]+'))) AS term
          FROM headlines)
    GROUP BY term
)
SELECT term, n_positive, n_negative,
       ln((n_positive + 1) * (SELECT count(*) + 2 FROM headlines WHERE label = 'negative')
          / ((n_negative + 1) * (SELECT count(*) + 2 FROM headlines WHERE label = 'positive')))
           AS weight,
       lexicon.weight AS listed_weight
FROM terms LEFT JOIN lexicon USING (term)
WHERE n_positive + n_negative >= 5
