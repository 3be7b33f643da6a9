SELECT country, year, population, urban_population, growth_rate, gdp_per_capita, test_score,
       life_expectancy, physician_density, death_rate AS mortality_rate,
       coalesce(conflict_level, 'Baixo') AS conflict_level,
       coalesce(religion, 'nao_informado') AS religion
FROM {{current_history}}
LEFT JOIN {{current_gdp}} USING (country, year)
LEFT JOIN {{current_test_scores}} USING (country, year)
LEFT JOIN {{current_life_expectancy}} USING (country, year)
LEFT JOIN {{current_physicians}} USING (country, year)
LEFT JOIN {{current_conflict}} USING (country, year)
LEFT JOIN (FROM {{current_religion_cells}} WHERE is_winner) USING (country, year)
LEFT JOIN (
    FROM {{current_mortality}} WHERE district IS NULL AND sex = 'All' AND age_group_code = 'Age_all'
) USING (country, year)
