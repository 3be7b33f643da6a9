SELECT country, year, gdp.row_id AS gdp_row_id, gdp_per_capita, life.row_id AS life_row_id,
       life_expectancy
FROM {{current_gdp}} AS gdp FULL JOIN {{current_life_expectancy}} AS life USING (country, year)
