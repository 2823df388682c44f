WITH
${archive_articles},
own AS (
    SELECT brand, source_domain, count(*) AS n_articles, avg(score) AS mean_score
    FROM brand_scores GROUP BY ALL HAVING count(*) >= 2
),
compared AS (
    SELECT own.*, count(*) AS n_others, avg(score) AS others_mean
    FROM own JOIN brand_scores other
        ON other.brand = own.brand AND other.source_domain <> own.source_domain
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT *, mean_score - others_mean AS slant FROM compared
