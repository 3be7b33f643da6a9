SELECT source, coalesce({{name_key(entity)}}, '') AS country, year, value, label
FROM (
    SELECT 'gdp_source' AS source, entity, year, gdp_per_capita AS value, NULL::VARCHAR AS label
    FROM {{clean_gdp}}
    UNION ALL
    SELECT 'education_source', entity, year, coalesce(education_score, 0), NULL
    FROM {{clean_education}}
    UNION ALL
    SELECT 'life_source', entity, year, life_expectancy, NULL FROM {{clean_life_expectancy}}
    UNION ALL
    SELECT 'mortality_source', entity, year, coalesce(mortality_rate, 0), NULL
    FROM {{clean_mortality}}
    UNION ALL
    SELECT 'physician_source', location, year, physician_density, NULL FROM {{clean_physicians}}
    UNION ALL
    SELECT 'conflict_source', entity, year, NULL, conflict_level FROM {{classify_conflict}}
)
UNION ALL
SELECT DISTINCT 'religion_source', {{name_key(state)}}, year, NULL::DOUBLE, cells.dominant_religion
FROM {{dominant_religion}} AS cells
WHERE cells.dominant_religion IS NOT NULL
