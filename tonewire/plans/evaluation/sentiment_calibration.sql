WITH
${sentence_scores},
forecasts AS (
    SELECT label, unnest(['positive', 'neutral', 'negative']) AS class_name,
           unnest([positive, neutral, negative]) AS q
    FROM labeled_headlines JOIN first_scores USING (article_id)
    WHERE label IN ('positive', 'neutral', 'negative')
)
SELECT class_name, least(9, floor(10 * q))::INT AS bin, count(*) AS n_headlines,
       avg(q) AS mean_probability, avg((label = class_name)::INT) AS observed_share,
       avg(pow(q - (label = class_name)::INT, 2)) AS brier
FROM forecasts WHERE q IS NOT NULL GROUP BY class_name, bin
