WITH
headlines AS (SELECT * FROM labeled_headlines WHERE label IN ('positive', 'neutral', 'negative')),
words AS (
    SELECT article_id, fold, label, lower(unnest(regexp_extract_all(text, '[\p{L}\p{N}]+'))) AS term
    FROM headlines
),
folds AS (SELECT DISTINCT fold FROM headlines),
priors AS (
    SELECT folds.fold, label AS class,
           count(*) / sum(count(*)) OVER (PARTITION BY folds.fold) AS prior
    FROM folds JOIN headlines ON headlines.fold <> folds.fold GROUP BY folds.fold, label
),
counts AS (
    SELECT folds.fold, label AS class, term, count(*) AS c
    FROM folds JOIN words ON words.fold <> folds.fold GROUP BY ALL
),
vocabulary AS (
    SELECT fold, term, count(*) OVER (PARTITION BY fold) AS v FROM counts GROUP BY fold, term
),
totals AS (SELECT fold, class, sum(c) AS t FROM counts GROUP BY ALL),
seen AS (SELECT article_id, term, v FROM words JOIN vocabulary USING (fold, term)),
trials AS (
    SELECT article_id, fold, label, unnest([0.1, 1, 10]::DOUBLE[]) AS smoothing FROM headlines
),
scores AS (
    SELECT article_id, smoothing, class,
           ln(prior) + coalesce(
               sum(ln((coalesce(c, 0) + smoothing) / (coalesce(t, 0) + smoothing * v))), 0
           ) AS score
    FROM trials
    JOIN priors USING (fold)
    LEFT JOIN totals USING (fold, class)
    LEFT JOIN seen USING (article_id)
    LEFT JOIN counts USING (fold, class, term)
    GROUP BY article_id, smoothing, class, prior
),
predictions AS (
    SELECT article_id, smoothing, min(class) AS predicted
    FROM (SELECT * FROM scores
          QUALIFY score >= max(score) OVER (PARTITION BY article_id, smoothing) - 1e-9)
    GROUP BY ALL
),
tested AS (
    SELECT smoothing, fold, count(*) AS n_tested, count(*) FILTER (predicted = label) AS n_correct
    FROM trials LEFT JOIN predictions USING (article_id, smoothing) GROUP BY ALL
)
SELECT *, n_correct / n_tested AS accuracy,
       smoothing = (SELECT smoothing FROM tested GROUP BY smoothing
                    ORDER BY sum(n_correct) DESC, smoothing LIMIT 1) AS chosen
FROM tested
