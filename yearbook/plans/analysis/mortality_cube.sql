SELECT scope, continent, decade, sex, age_group_code, sum(deaths)::BIGINT AS deaths,
       count(*) AS row_count, count(DISTINCT country) AS countries
FROM (
    SELECT if(district IS NULL, 'national', 'district') AS scope,
           coalesce(continent, 'desconhecido') AS continent,
           (floor(year / 10) * 10)::INTEGER AS decade, sex, age_group_code, country, deaths
    FROM {{current_mortality}}
    JOIN {{standard_population}} USING (age_group_code)
    LEFT JOIN continent_lookup USING (country)
    WHERE sex IN ('Male', 'Female') AND deaths IS NOT NULL
)
GROUP BY scope, CUBE (continent, decade, sex, age_group_code)
