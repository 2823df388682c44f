WITH
${archive_articles},
drivers AS (
    SELECT brand, term, count(DISTINCT article) AS n_articles, n_articles * weight AS contribution
    FROM (SELECT brand, article, lower(unnest(regexp_extract_all(text, '[\p{L}\p{N}]+'))) AS term
          FROM brand_articles)
    JOIN lexicon USING (term)
    WHERE weight <> 0 GROUP BY brand, term, weight
)
SELECT brand,
       row_number() OVER (PARTITION BY brand ORDER BY abs(contribution) DESC, term)::INT AS place,
       term, n_articles, contribution
FROM drivers QUALIFY place <= 5
