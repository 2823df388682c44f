-- From tagged(article_id, tokens): the chunks that the begin/inside/outside tags mark.
tag_rows AS (
    SELECT article_id, position, token.word, token.tag,
           CASE WHEN token.tag LIKE 'B-_%' OR token.tag LIKE 'I-_%'
                THEN substr(token.tag, 3) END AS entity_type
    FROM (SELECT article_id, generate_subscripts(tokens, 1) - 1 AS position, unnest(tokens) AS token
          FROM (SELECT DISTINCT ON (article_id) * FROM tagged))
),
tag_starts AS (
    SELECT *, tag LIKE 'B-%' OR entity_type IS DISTINCT FROM
              lag(entity_type) OVER (PARTITION BY article_id ORDER BY position) AS starts
    FROM tag_rows
),
tag_chunks AS (
    SELECT article_id, min(position)::INT AS first_token, max(position)::INT AS last_token,
           coalesce(string_agg(word, ' ' ORDER BY position), '') AS entity, entity_type
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY article_id ORDER BY position) AS chunk
          FROM tag_starts WHERE entity_type IS NOT NULL)
    GROUP BY article_id, chunk, entity_type
)
