WITH
${entity_pairs}
SELECT entity_a, entity_b, n_shared AS n_articles,
       n_shared * (SELECT count(*) FROM stored) / (n_a * n_b) AS lift, mean_score
FROM pairs WHERE entity_a < entity_b AND n_shared >= 2
