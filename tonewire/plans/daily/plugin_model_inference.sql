WITH
${english_articles},
texts AS (SELECT text FROM english_rows),
${word_tone},
odds AS (
    SELECT article_id, total_weight AS s, greatest(abs(s), 1) AS largest,
           exp(s - largest) AS up, exp(1 - largest) AS flat, exp(-s - largest) AS down
    FROM english_rows JOIN tone ON text IS NOT DISTINCT FROM toned_text
)
SELECT article_id,
       CASE WHEN s > 1 THEN 'positive' WHEN s < -1 THEN 'negative' ELSE 'neutral' END AS sentiment,
       up / (up + flat + down) AS positive, flat / (up + flat + down) AS neutral,
       down / (up + flat + down) AS negative, positive - negative AS score
FROM odds
