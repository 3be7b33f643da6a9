SELECT religion_class, avg(gdp_per_capita) AS mean_gdp,
       avg(life_expectancy) AS mean_life_expectancy, avg(mortality_rate) AS mean_mortality
FROM {{described_facts}}
GROUP BY ALL
