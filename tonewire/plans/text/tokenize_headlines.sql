WITH pieces AS (
    SELECT article_id, generate_subscripts(runs, 1) AS run, unnest(runs) AS piece
    FROM (SELECT DISTINCT article_id,
                 regexp_extract_all(title, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+') AS runs
          FROM articles)
),
located AS (
    SELECT *, sum(length(piece)) OVER (PARTITION BY article_id ORDER BY run) AS stop FROM pieces
)
SELECT article_id, (row_number() OVER (PARTITION BY article_id ORDER BY run) - 1)::INT AS position,
       piece AS token, (stop - length(piece))::INT AS begin_char, (stop - 1)::INT AS end_char
FROM located WHERE regexp_matches(piece, '[\p{L}\p{N}]')
