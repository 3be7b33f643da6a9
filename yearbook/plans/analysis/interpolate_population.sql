WITH steps AS (
    SELECT country, year AS start_year, population, lead(year) OVER in_time AS end_year,
           lead(population) OVER in_time - population AS change
    FROM {{current_history}}
    WHERE population IS NOT NULL
    WINDOW in_time AS (PARTITION BY country ORDER BY year)
)
SELECT country, start_year AS year, population::DOUBLE AS population, true AS is_observed FROM steps
UNION ALL
SELECT country, year::INTEGER, population + change * (year - start_year) / (end_year - start_year),
       false
FROM (
    SELECT *, unnest(range(start_year + 1, end_year)) AS year
    FROM steps WHERE end_year - start_year <= 10
)
