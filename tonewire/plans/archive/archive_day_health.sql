WITH
${archive_articles},
article_days AS (SELECT day, count(*) AS n FROM stored GROUP BY day),
row_days AS (
    SELECT timezone('UTC', date_publish)::DATE AS day, count(*) AS n
    FROM result_archive GROUP BY day
),
typical AS (SELECT median(n) AS n FROM stored JOIN article_days USING (day)),
busy AS (
    SELECT day, n, lead(day, 2) OVER (ORDER BY day) AS third
    FROM article_days WHERE 4 * n >= (FROM typical)
),
calendar AS (
    SELECT first + unnest(range(last - first + 1))::INT AS day
    FROM (SELECT min(day) AS first, max(third) AS last FROM busy WHERE third - day < 7)
),
compared AS (
    SELECT day, coalesce(row_days.n, 0) AS n_rows, coalesce(article_days.n, 0) AS n_articles,
           coalesce((SELECT median(n) FROM busy WHERE abs(busy.day - calendar.day) <= 28),
                    (FROM typical)) AS n_expected
    FROM calendar LEFT JOIN row_days USING (day) LEFT JOIN article_days USING (day)
)
SELECT *, CASE WHEN 2 * n_articles < n_expected THEN 'thin'
               WHEN 2 * n_rows > 3 * n_articles THEN 'repeated' ELSE 'ok' END AS status
FROM compared
