WITH
${chunk_mentions},
unlisted AS (
    SELECT * FROM chunk_mentions
    JOIN (SELECT DISTINCT article_id, source_domain, date_crawled FROM articles) USING (article_id)
    WHERE name IS NOT NULL AND entity_type IS NOT NULL
      AND name NOT IN (SELECT phrase FROM gazetteer)
),
types AS (
    SELECT name, entity_type, count(*) / sum(count(*)) OVER (PARTITION BY name) AS type_share
    FROM unlisted GROUP BY name, entity_type
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, entity_type) = 1
),
reach AS (
    SELECT name, count(DISTINCT article_id) AS n_articles,
           count(DISTINCT source_domain) AS n_outlets, min(date_crawled) AS first_crawled
    FROM unlisted GROUP BY name
)
SELECT * FROM types JOIN reach USING (name) WHERE n_outlets >= 2
