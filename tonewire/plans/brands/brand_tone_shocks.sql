WITH
${archive_articles},
today AS (
    SELECT brand, day, count(*) AS n_articles, avg(score) AS mean_score
    FROM brand_scores GROUP BY brand, day
),
compared AS (
    SELECT today.*, count(*) AS base_n, avg(score) AS base_mean, stddev_samp(score) AS base_sd
    FROM today JOIN brand_scores past
        ON past.brand = today.brand AND today.day - past.day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, (mean_score - base_mean) * sqrt(n_articles) / base_sd AS z, abs(z) >= 3 AS is_shock
FROM compared WHERE base_n >= 5 AND base_sd > 0.001
