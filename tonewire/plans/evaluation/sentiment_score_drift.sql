WITH
${sentence_scores},
scores AS (
    SELECT day, score, least(9, floor((score + 1) * 5)) AS bin
    FROM first_scores
    JOIN (SELECT DISTINCT article_id, timezone('UTC', annotated_at)::DATE AS day
          FROM sentiment_annotations) USING (article_id)
    WHERE score IS NOT NULL
),
history AS (
    SELECT score, least(9, floor((score + 1) * 5)) AS bin
    FROM result_archive WHERE score BETWEEN -1 AND 1
),
baseline AS (
    SELECT bin, (count(score) + 1) / (sum(count(score)) OVER () + 10) AS b
    FROM (SELECT unnest(range(10)) AS bin) LEFT JOIN history USING (bin) GROUP BY bin
),
days AS (SELECT day, count(*) AS n_scores, avg(score) AS mean_score FROM scores GROUP BY day),
shares AS (
    SELECT day, n_scores, mean_score, bin, (count(score) + 1) / (n_scores + 10) AS a
    FROM (SELECT *, unnest(range(10)) AS bin FROM days) LEFT JOIN scores USING (day, bin)
    GROUP BY day, n_scores, mean_score, bin
)
SELECT day, n_scores, mean_score, sum((a - b) * ln(a / b)) AS drift
FROM shares JOIN baseline USING (bin) GROUP BY ALL
