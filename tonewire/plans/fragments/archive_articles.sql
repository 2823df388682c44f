-- The archive's distinct rows, their entries, and their distinct names and brands.
stored AS MATERIALIZED (
    SELECT row_number() OVER () AS article, text, source_domain, date_publish,
           timezone('UTC', date_publish)::DATE AS day, score AS stored_score,
           CASE WHEN score BETWEEN -1 AND 1 THEN score END AS score,
           predicted_entity_and_sentiment[1][3] AS label, predicted_entity_and_sentiment AS entries
    FROM (SELECT DISTINCT * FROM result_archive)
),
mentions AS (
    SELECT * EXCLUDE (entry), entry[1] AS entity, entry[2] AS entity_type, entry[3] AS sentiment
    FROM (SELECT * EXCLUDE (entries), (generate_subscripts(entries, 1) - 1)::INT AS position,
                 unnest(entries) AS entry
          FROM stored)
),
entity_articles AS (
    SELECT DISTINCT entity, article, day, score FROM mentions WHERE entity IS NOT NULL
),
brand_articles AS (
    SELECT DISTINCT entity AS brand, article, text, source_domain, day, score, label
    FROM mentions WHERE entity IS NOT NULL AND entity_type = 'ORG'
),
brand_scores AS (SELECT * FROM brand_articles WHERE score IS NOT NULL)
