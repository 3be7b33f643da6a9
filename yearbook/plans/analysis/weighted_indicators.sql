SELECT year, continent, sum(people)::BIGINT AS population,
       weighted_avg(gdp_per_capita, people) AS weighted_gdp,
       coalesce(sum(people) FILTER (gdp_per_capita IS NOT NULL), 0)::BIGINT AS gdp_population,
       weighted_avg(life_expectancy, people) AS weighted_life_expectancy,
       coalesce(sum(people) FILTER (life_expectancy IS NOT NULL), 0)::BIGINT AS life_population
FROM (SELECT country, year, continent, population AS people FROM {{placed_history}})
LEFT JOIN {{current_gdp}} USING (country, year)
LEFT JOIN {{current_life_expectancy}} USING (country, year)
WHERE people > 0
GROUP BY year, continent
