SELECT row_id, entity, code, year,
       number_deaths_civilians__conflict_type_all
           + number_deaths_unknown__conflict_type_all
           + number_deaths_combatants__conflict_type_all AS total_deaths,
       CASE WHEN total_deaths < 100 THEN 'Baixo' WHEN total_deaths < 1000 THEN 'Médio'
            ELSE 'Alto' END AS conflict_level
FROM conflict_source
WHERE year IS NOT NULL
