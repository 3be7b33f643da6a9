SELECT religion_class, avg(gdp_per_capita) AS mean_gdp,
       avg(life_expectancy) AS mean_life_expectancy, avg(mortality_rate) AS mean_mortality
FROM {{load_warehouse}} JOIN {{build_dim_religion}} USING (religion_id)
GROUP BY ALL
