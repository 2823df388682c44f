WITH
${archive_articles}
SELECT brand, day, count(*) AS n_articles,
       count(*) FILTER (label = 'positive') AS n_positive,
       count(*) FILTER (label = 'neutral') AS n_neutral,
       count(*) FILTER (label = 'negative') AS n_negative,
       avg(score) AS mean_score
FROM brand_articles GROUP BY brand, day
