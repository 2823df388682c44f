WITH
classes(name) AS (VALUES ('positive'), ('neutral'), ('negative')),
texts AS (SELECT * FROM labeled_headlines WHERE fold = 0 AND label IN (SELECT name FROM classes)),
${word_tone},
judged AS (
    SELECT label AS truth, unnest(['lexicon', 'weighted_lexicon']) AS labeller,
           unnest([sentiment, CASE WHEN total_weight > 1 THEN 'positive'
                                   WHEN total_weight < -1 THEN 'negative' ELSE 'neutral' END])
               AS predicted
    FROM texts JOIN tone ON text IS NOT DISTINCT FROM toned_text
)
SELECT model, name AS label, count(*) FILTER (truth = name) AS n_true,
       count(*) FILTER (predicted = name) AS n_predicted,
       count(*) FILTER (truth = predicted) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS "precision", n_correct / nullif(n_true, 0) AS recall,
       2 * n_correct / nullif(n_true + n_predicted, 0) AS f1
FROM (SELECT unnest(['lexicon', 'weighted_lexicon']) AS model, name FROM classes)
LEFT JOIN judged ON labeller = model AND (truth = name OR predicted = name)
GROUP BY model, name
