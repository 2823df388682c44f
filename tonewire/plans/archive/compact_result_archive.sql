SELECT date_trunc('month', timezone('UTC', date_publish))::DATE AS month,
       sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       sum(len(predicted_entity_and_sentiment))::BIGINT AS entries_after
FROM (SELECT *, count(*) AS copies FROM result_archive GROUP BY ALL)
GROUP BY month
