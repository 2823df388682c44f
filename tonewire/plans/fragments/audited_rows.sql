-- Every row of the archive with the first thing that is wrong with it, or 'ok'.
audited AS (
    SELECT *, predicted_entity_and_sentiment[1][3] AS label,
           CASE label WHEN 'positive' THEN positive WHEN 'neutral' THEN neutral
                      WHEN 'negative' THEN negative END AS of_label,
           CASE WHEN coalesce(isnan(positive) OR isnan(neutral) OR isnan(negative) OR isnan(score),
                              true) THEN 'missing_number'
                WHEN positive NOT BETWEEN 0 AND 1 OR neutral NOT BETWEEN 0 AND 1
                     OR negative NOT BETWEEN 0 AND 1
                     OR abs(positive + neutral + negative - 1) > 0.001
                     OR abs(score - (positive - negative)) > 0.001 THEN 'bad_number'
                WHEN of_label IS NULL THEN 'bad_label'
                WHEN greatest(positive, neutral, negative) > of_label THEN 'label_mismatch'
                ELSE 'ok' END AS finding
    FROM result_archive
)
