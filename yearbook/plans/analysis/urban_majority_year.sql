SELECT country, min(year) AS first_year, max(year) AS last_year,
       arg_min(100 * urban_population / population, year) AS first_share,
       arg_max(100 * urban_population / population, year) AS last_share,
       min(year) FILTER (2 * urban_population > population) AS majority_year
FROM {{current_history}}
WHERE population > 0 AND urban_population IS NOT NULL
GROUP BY country
