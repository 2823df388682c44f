WITH
${archive_articles},
bad_days AS (
    SELECT brand, day, day - row_number() OVER (PARTITION BY brand ORDER BY day)::INT AS spell
    FROM brand_scores GROUP BY brand, day
    HAVING count(*) FILTER (score < 0) > count(*) FILTER (score > 0)
)
SELECT brand, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::INT AS n_days,
       count(*) AS n_articles, avg(score) AS mean_score
FROM bad_days JOIN brand_scores USING (brand, day)
GROUP BY brand, spell HAVING n_days >= 2
