WITH incomes AS (
    SELECT year, population AS people, gdp_per_capita AS income,
           sum(income * people) OVER world / sum(people) OVER world AS world_mean,
           sum(income * people) OVER nearby / sum(people) OVER nearby AS continent_mean
    FROM {{placed_history}} JOIN {{current_gdp}} USING (country, year)
    WHERE population > 0 AND gdp_per_capita > 0
    WINDOW world AS (PARTITION BY year), nearby AS (PARTITION BY year, continent)
)
SELECT year, count(*) AS countries,
       weighted_avg(income / world_mean * ln(income / world_mean), people) AS theil_index,
       weighted_avg(income / world_mean * ln(continent_mean / world_mean), people)
           AS between_continents,
       weighted_avg(income / world_mean * ln(income / continent_mean), people) AS within_continents
FROM incomes
GROUP BY year
