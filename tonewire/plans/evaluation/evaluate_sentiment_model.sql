WITH
${sentence_scores},
classes(name) AS (VALUES ('positive'), ('neutral'), ('negative')),
judged AS (
    SELECT label AS truth, sentiment
    FROM labeled_headlines LEFT JOIN first_scores USING (article_id)
    WHERE label IN (SELECT name FROM classes)
)
SELECT name AS label, count(*) FILTER (truth = name) AS n_true,
       count(*) FILTER (sentiment = name) AS n_predicted,
       count(*) FILTER (truth = sentiment) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS "precision", n_correct / nullif(n_true, 0) AS recall,
       2 * n_correct / nullif(n_true + n_predicted, 0) AS f1
FROM classes LEFT JOIN judged ON truth = name OR sentiment = name
GROUP BY name
