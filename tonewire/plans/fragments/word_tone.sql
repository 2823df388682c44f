-- From texts(text) and lexicon: each text's tone words and what follows from them.
text_words AS (
    SELECT text, lower(unnest(regexp_extract_all(text, '[\p{L}\p{N}]+'))) AS term
    FROM (SELECT DISTINCT text FROM texts)
),
word_counts AS (
    SELECT text, count(*) FILTER (weight > 0) AS p, count(*) FILTER (weight < 0) AS n,
           coalesce(sum(weight), 0) AS total_weight
    FROM (SELECT DISTINCT text FROM texts)
    LEFT JOIN (SELECT text, weight FROM text_words JOIN lexicon USING (term)) USING (text)
    GROUP BY text
),
tone AS (
    SELECT text AS toned_text, p, n, total_weight,
           CASE WHEN p > n THEN 'positive' WHEN n > p THEN 'negative'
                ELSE 'neutral' END AS sentiment,
           (p + 1) / (p + n + 3) AS positive, 1 / (p + n + 3) AS neutral,
           (n + 1) / (p + n + 3) AS negative, positive - negative AS score
    FROM word_counts
)
