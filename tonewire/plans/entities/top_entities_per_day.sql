WITH
${archive_articles},
counts AS (
    SELECT day, entity_type, entity, count(DISTINCT article) AS n_articles
    FROM mentions WHERE entity IS NOT NULL AND entity_type IS NOT NULL GROUP BY ALL
)
SELECT day, entity_type,
       row_number() OVER (PARTITION BY day, entity_type ORDER BY n_articles DESC, entity)::INT
           AS place,
       entity, n_articles
FROM counts QUALIFY place <= 10
