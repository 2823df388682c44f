WITH RECURSIVE
${archive_articles},
observations AS MATERIALIZED (
    SELECT brand, source_domain, score, avg(score) OVER () AS mean
    FROM brand_scores WHERE source_domain IS NOT NULL
),
-- Even stages hold outlet effects and update brands; odd stages do the reverse.
updates AS MATERIALIZED (
    SELECT 0 AS parity, source_domain AS given, brand AS updated, score - mean AS excess
    FROM observations
    UNION ALL
    SELECT 1, brand, source_domain, score - mean FROM observations
),
effects(stage, name, effect) AS (
    SELECT DISTINCT 0, source_domain, 0::DOUBLE FROM observations
    UNION ALL
    SELECT stage + 1, updated, sum(excess - effect) / (count(*) + 5)
    FROM effects JOIN updates ON given = name AND parity = stage % 2
    WHERE stage < 19 GROUP BY stage, updated
)
SELECT brand, count(*) AS n_articles, avg(score) AS raw_score,
       any_value(mean + effect) AS adjusted_score
FROM observations JOIN effects ON name = brand AND stage = 19
GROUP BY brand
