WITH
${archive_articles}
SELECT today.brand, today.day,
       count(*) FILTER (today.day - past.day < 7) AS n_7d,
       avg(score) FILTER (today.day - past.day < 7) AS mean_7d,
       count(*) FILTER (today.day - past.day < 28) AS n_28d,
       avg(score) FILTER (today.day - past.day < 28) AS mean_28d,
       max(past.day) FILTER (past.day < today.day) AS previous_day
FROM (SELECT DISTINCT brand, day FROM brand_scores) today
JOIN brand_scores past ON past.brand = today.brand AND past.day <= today.day
GROUP BY today.brand, today.day
