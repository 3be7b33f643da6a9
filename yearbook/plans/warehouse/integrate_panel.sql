WITH named AS (SELECT * FROM {{conform_sources}} WHERE country != '')
SELECT row_id, country, year,
       coalesce(conflict.label, 'Baixo') AS conflict_level,
       faith.label AS religion,
       coalesce(base.population, 0) AS population,
       coalesce(base.urban_population, 0) AS urban_population,
       coalesce(base.population - base.urban_population, 0) AS rural_population,
       coalesce({{finite(growth_rate)}}, 0) AS growth_rate,
       life.value AS life_expectancy,
       mortality.value AS mortality_rate,
       gdp.value AS gdp_per_capita,
       education.value AS education_score,
       physicians.value AS physician_density
FROM (SELECT * REPLACE ({{name_key(country)}} AS country) FROM history_archive) AS base
LEFT JOIN (FROM named WHERE source = 'gdp_source') AS gdp USING (country, year)
LEFT JOIN (FROM named WHERE source = 'education_source') AS education USING (country, year)
LEFT JOIN (FROM named WHERE source = 'life_source') AS life USING (country, year)
LEFT JOIN (FROM named WHERE source = 'mortality_source') AS mortality USING (country, year)
LEFT JOIN (FROM named WHERE source = 'physician_source') AS physicians USING (country, year)
LEFT JOIN (FROM named WHERE source = 'conflict_source') AS conflict USING (country, year)
LEFT JOIN (FROM named WHERE source = 'religion_source') AS faith USING (country, year)
WHERE year IS NOT NULL
