SELECT conflict_level, level_order, avg(population) / 1e6 AS mean_population_millions,
       avg(urban_population) / 1e6 AS mean_urban_millions, avg(gdp_per_capita) AS mean_gdp
FROM (VALUES ('Baixo', 1), ('Médio', 2), ('Alto', 3)) AS levels (conflict_level, level_order)
LEFT JOIN {{build_fact}} USING (conflict_level)
GROUP BY ALL
