WITH
${chunk_mentions},
names AS (
    SELECT name, count(*) AS n_mentions
    FROM chunk_mentions WHERE name IS NOT NULL AND entity_type = 'ORG' GROUP BY name
),
phrases AS (SELECT phrase, brand_id FROM gazetteer WHERE brand_id IS NOT NULL),
-- Each spelling in lower case without its character at position "gap"; gap 0 leaves it whole.
variants AS (
    SELECT spelling, gap,
           left(lower(spelling), greatest(gap - 1, 0)) || substr(lower(spelling), gap + 1) AS rest
    FROM (SELECT spelling, unnest(range(length(lower(spelling)) + 1)) AS gap
          FROM (SELECT name AS spelling FROM names UNION SELECT phrase FROM phrases))
),
best AS (
    SELECT name, phrase, brand_id,
           CASE WHEN name = phrase THEN 1 WHEN lower(name) = lower(phrase) THEN 2 ELSE 3 END AS kind
    FROM names
    JOIN variants written ON written.spelling = name
    JOIN variants listed ON listed.rest = written.rest
    JOIN phrases ON listed.spelling = phrase
    WHERE (written.gap = listed.gap OR written.gap = 0 OR listed.gap = 0)
      AND (kind < 3 OR length(name) >= 5)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY kind, phrase) = 1
)
SELECT name, n_mentions, ['exact', 'case', 'near', 'none'][coalesce(kind, 4)] AS match_kind,
       phrase, brand_id
FROM names LEFT JOIN best USING (name)
