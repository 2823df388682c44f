WITH
${archive_articles},
weekly AS (
    SELECT date_trunc('week', day)::DATE AS week, entity, count(*) AS n_articles
    FROM entity_articles GROUP BY ALL
),
compared AS (
    SELECT weekly.*, coalesce(earlier.n_articles, 0) AS n_before,
           (weekly.n_articles + 1) / (n_before + 1) AS growth
    FROM weekly
    LEFT JOIN weekly earlier ON earlier.entity = weekly.entity AND earlier.week = weekly.week - 7
)
SELECT week,
       row_number() OVER (PARTITION BY week ORDER BY growth DESC, n_articles DESC, entity)::INT
           AS place,
       entity, n_articles, n_before, growth
FROM compared WHERE n_articles > n_before QUALIFY place <= 20
