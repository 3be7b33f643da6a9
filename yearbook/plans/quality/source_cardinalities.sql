-- The exact counts that approx_source_cardinalities estimates.
SELECT coalesce(source, 'all') AS source, count(*) AS row_count,
       count(DISTINCT country) AS countries, count(DISTINCT (country, year)) AS country_years
FROM {{feed_rows}}
WHERE country != '' AND year IS NOT NULL
GROUP BY ROLLUP (source)
