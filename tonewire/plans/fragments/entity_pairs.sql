-- Every ordered pair of names that share an article, with the article counts of both.
${archive_articles},
entity_counts AS (SELECT entity, count(*) AS n FROM entity_articles GROUP BY entity),
pairs AS MATERIALIZED (
    SELECT a.entity AS entity_a, b.entity AS entity_b, count_a.n AS n_a, count_b.n AS n_b,
           count(*) AS n_shared, avg(a.score) AS mean_score
    FROM entity_articles a
    JOIN entity_articles b ON a.article = b.article AND a.entity <> b.entity
    JOIN entity_counts count_a ON count_a.entity = a.entity
    JOIN entity_counts count_b ON count_b.entity = b.entity
    GROUP BY ALL
)
