WITH
${english_articles},
words AS (
    SELECT article_id, regexp_extract_all(coalesce(text, ''), '[\p{L}\p{N}]+') AS tokens
    FROM english_articles
),
components AS (
    SELECT article_id, generate_subscripts(vector, 1) AS axis, unnest(vector)::DOUBLE AS component
    FROM (SELECT article_id, unnest(tokens) AS token FROM words) JOIN token_vectors USING (token)
),
pooled AS (
    SELECT article_id, max(n) AS n_known, list(mean ORDER BY axis) AS embedding
    FROM (SELECT article_id, axis, count(*) AS n, avg(component) AS mean
          FROM components GROUP BY ALL)
    GROUP BY article_id
)
SELECT article_id, len(tokens)::INT AS n_tokens, coalesce(n_known, 0)::INT AS n_known, embedding
FROM words LEFT JOIN pooled USING (article_id)
