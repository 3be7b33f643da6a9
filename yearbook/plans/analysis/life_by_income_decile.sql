SELECT year, (10 * (place - 1) // size + 1)::INTEGER AS decile, count(*) AS countries,
       min(gdp_per_capita) AS min_gdp, max(gdp_per_capita) AS max_gdp,
       avg(life_expectancy) AS mean_life_expectancy
FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY gdp_per_capita, country) AS place,
           count(*) OVER (PARTITION BY year) AS size
    FROM {{current_wealth_and_health}}
)
GROUP BY ALL
