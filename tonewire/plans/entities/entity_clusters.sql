WITH RECURSIVE
${entity_pairs},
links AS (SELECT * FROM pairs WHERE n_shared >= 2 AND 20 * n_shared >= n_a + n_b - n_shared),
reached(entity, other) AS (
    SELECT entity_a, entity_a FROM links
    UNION
    SELECT entity_b, other FROM reached JOIN links ON entity_a = entity WHERE other < entity_b
)
SELECT entity, min(other) AS cluster_name, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reached GROUP BY entity
