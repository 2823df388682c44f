-- The outside sentiment model's typed output, for all sentences and for the first of each article.
sentence_texts AS (
    SELECT article_id, (generate_subscripts(class, 1) - 1)::INT AS position,
           unnest(class) AS sentence
    FROM (SELECT DISTINCT ON (article_id) * FROM sentiment_annotations)
),
sentence_numbers AS (
    SELECT article_id, position, sentence.result AS sentiment,
           [TRY_CAST(sentence.metadata[name] AS DOUBLE)
            FOR name IN ['positive', 'neutral', 'negative']] AS numbers
    FROM sentence_texts
),
sentence_scores AS (
    SELECT article_id, position, sentiment,
           CASE WHEN numbers[1] BETWEEN 0 AND 1 THEN numbers[1] END AS positive,
           CASE WHEN numbers[2] BETWEEN 0 AND 1 THEN numbers[2] END AS neutral,
           CASE WHEN numbers[3] BETWEEN 0 AND 1 THEN numbers[3] END AS negative,
           positive - negative AS score
    FROM sentence_numbers
),
first_scores AS (SELECT * EXCLUDE (position) FROM sentence_scores WHERE position = 0)
