SELECT country, year, gdp_per_capita, life_expectancy
FROM {{current_gdp}} JOIN {{current_life_expectancy}} USING (country, year)
WHERE gdp_per_capita IS NOT NULL AND life_expectancy IS NOT NULL
