WITH scoped AS (
    SELECT year, 'continent' AS scope, continent, population AS people, urban_population
    FROM {{placed_history}}
    UNION ALL SELECT year, 'world', 'all', population, urban_population FROM {{placed_history}}
)
SELECT year, scope, continent, count(*) AS countries, sum(people)::BIGINT AS population,
       100 * sum(urban_population) / nullif(sum(people) FILTER (urban_population IS NOT NULL), 0)
           AS urban_percent,
       100 * sum(people) / nullif(any_value(world), 0) AS world_share
FROM scoped
JOIN (SELECT year, sum(population) AS world FROM {{placed_history}} GROUP BY year) USING (year)
GROUP BY year, scope, continent
