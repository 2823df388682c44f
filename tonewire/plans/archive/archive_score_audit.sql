WITH
${audited_rows},
dated AS (SELECT timezone('UTC', date_publish)::DATE AS day, finding FROM audited)
SELECT day, finding, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM dated GROUP BY day, finding
