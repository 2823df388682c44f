-- From texts(text) and gazetteer: the leftmost-longest matches, as rows and as one list per text.
split_texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, text,
           regexp_extract_all(text, '[^\p{L}\p{N}]*[\p{L}\p{N}]+') AS pieces
    FROM (SELECT DISTINCT text FROM texts)
),
text_pieces AS (
    SELECT text_id, generate_subscripts(pieces, 1) - 1 AS position, unnest(pieces) AS piece
    FROM split_texts
),
run_lengths AS (
    SELECT unnest(range(1, max(len(regexp_extract_all(phrase, '[\p{L}\p{N}]+'))) + 1)) AS n_tokens
    FROM gazetteer
),
token_runs AS (
    SELECT text_id, position AS first_token, max(position) OVER run AS last_token,
           regexp_replace(string_agg(piece, '') OVER run, '^[^\p{L}\p{N}]+', '') AS phrase
    FROM text_pieces, run_lengths
    WINDOW run AS (PARTITION BY text_id, n_tokens ORDER BY position
                   ROWS BETWEEN CURRENT ROW AND n_tokens - 1 FOLLOWING)
),
longest_hits AS MATERIALIZED (
    SELECT DISTINCT text_id, first_token, last_token, phrase, entity_type, brand_id
    FROM token_runs JOIN gazetteer USING (phrase)
    QUALIFY last_token = max(last_token) OVER (PARTITION BY text_id, first_token)
),
next_hits AS MATERIALIZED (
    SELECT hit.text_id, hit.first_token, later.first_token AS next_token
    FROM longest_hits hit
    ASOF JOIN longest_hits later
        ON hit.text_id = later.text_id AND hit.last_token < later.first_token
),
taken_hits(text_id, first_token) AS (
    SELECT text_id, min(first_token) FROM longest_hits GROUP BY text_id
    UNION ALL
    SELECT text_id, next_token FROM taken_hits JOIN next_hits USING (text_id, first_token)
),
matches AS (
    SELECT text, first_token, last_token, phrase, entity_type, brand_id
    FROM taken_hits JOIN longest_hits USING (text_id, first_token) JOIN split_texts USING (text_id)
),
entity_lists AS (
    SELECT text, list([phrase, entity_type] ORDER BY first_token) AS entities
    FROM matches GROUP BY text
)
