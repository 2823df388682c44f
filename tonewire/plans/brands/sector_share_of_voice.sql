WITH RECURSIVE
${english_articles},
texts AS (SELECT text FROM english_articles),
${phrase_matches},
weekly AS (
    SELECT date_trunc('week', date_crawled)::DATE AS week, brand_id, brand_name, sector,
           count(DISTINCT article_id) AS n_articles
    FROM english_articles JOIN matches USING (text) JOIN brands USING (brand_id)
    WHERE sector IS NOT NULL GROUP BY ALL
)
SELECT *, n_articles / sum(n_articles) OVER (PARTITION BY week, sector) AS share FROM weekly
