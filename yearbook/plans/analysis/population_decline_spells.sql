WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY year)
              - row_number() OVER (PARTITION BY country, population_change < 0 ORDER BY year) AS spell
    FROM {{growth_between_observations}}
)
SELECT country, min(previous_year) AS start_year, max(year) AS end_year,
       count(*)::INTEGER AS step_count, (-sum(population_change))::BIGINT AS population_lost
FROM steps
WHERE population_change < 0
GROUP BY country, spell
