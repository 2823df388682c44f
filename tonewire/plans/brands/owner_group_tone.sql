WITH RECURSIVE
${archive_articles},
members(brand_id, member) AS (
    SELECT brand_id, brand_id FROM brands
    UNION
    SELECT members.brand_id, owned.brand_id FROM members JOIN brands owned ON parent_id = member
),
covered AS (
    SELECT members.brand_id, article, score, bool_or(member = members.brand_id) AS is_own
    FROM entity_articles
    JOIN gazetteer ON phrase = entity
    JOIN members ON member = gazetteer.brand_id
    WHERE score IS NOT NULL GROUP BY ALL
)
SELECT brand_id, brand_name, n_members, count(*) FILTER (is_own) AS own_articles,
       count(article) AS group_articles, avg(score) AS group_score
FROM brands
JOIN (SELECT brand_id, count(*) AS n_members FROM members GROUP BY brand_id) USING (brand_id)
LEFT JOIN covered USING (brand_id)
GROUP BY ALL
