WITH RECURSIVE
${entity_pairs},
nodes AS (
    SELECT entity_a AS entity, count(*) AS n_links, sum(n_shared)::BIGINT AS strength,
           count(*) OVER () AS n_nodes
    FROM pairs GROUP BY entity_a
),
ranks(iteration, entity, influence) AS (
    SELECT 0, entity, 1 / n_nodes FROM nodes
    UNION ALL
    SELECT iteration + 1, entity_b, 0.15 / n_nodes + 0.85 * sum(influence * n_shared / strength)
    FROM ranks JOIN nodes USING (entity) JOIN pairs ON entity_a = entity
    WHERE iteration < 10 GROUP BY iteration, entity_b, n_nodes
)
SELECT entity, n_links, strength, influence
FROM ranks JOIN nodes USING (entity) WHERE iteration = 10
