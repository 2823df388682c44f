WITH
${archive_articles},
headlines AS (
    SELECT brand, 'best' AS side, text, max(score) AS score
    FROM brand_scores WHERE score > 0 GROUP BY ALL
    UNION ALL
    SELECT brand, 'worst', text, min(score) FROM brand_scores WHERE score < 0 GROUP BY ALL
)
SELECT brand, side,
       row_number() OVER (PARTITION BY brand, side ORDER BY abs(score) DESC, text)::INT AS place,
       text, score
FROM headlines QUALIFY place <= 3
