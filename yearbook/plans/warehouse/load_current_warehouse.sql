WITH scores AS (SELECT min(test_score) AS low, max(test_score) AS high FROM {{current_test_scores}})
SELECT country, year, coalesce(continent, 'desconhecido') AS continent, religion, conflict_level,
       coalesce(panel.population, 0) AS population,
       coalesce(panel.urban_population, 0) AS urban_population,
       coalesce(panel.population - panel.urban_population, 0) AS rural_population,
       coalesce(growth_rate, 0) AS growth_rate,
       life_expectancy,
       CASE WHEN reports.row_id IS NOT NULL THEN coalesce(death_rate, 0) END AS mortality_rate,
       gdp_per_capita,
       (SELECT if(low = high, 0 * test_score, (test_score - low) / (high - low) * 100) FROM scores)
           AS education_score,
       physician_density
FROM {{current_panel}} AS panel
LEFT JOIN continent_lookup USING (country)
LEFT JOIN (
    FROM {{current_mortality}} WHERE district IS NULL AND sex = 'All' AND age_group_code = 'Age_all'
) AS reports USING (country, year)
WHERE length(country) <= 200 AND coalesce(length(continent), 0) <= 200
