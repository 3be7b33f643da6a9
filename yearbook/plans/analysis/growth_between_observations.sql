SELECT country, year, lag(year) OVER in_time AS previous_year,
       population - lag(population) OVER in_time AS population_change,
       100 * (pow(population / lag(population) OVER in_time, 1 / (year - previous_year)) - 1)
           AS annual_growth_percent,
       growth_rate AS reported_growth_rate
FROM {{current_history}}
WHERE population > 0
WINDOW in_time AS (PARTITION BY country ORDER BY year)
QUALIFY previous_year IS NOT NULL
