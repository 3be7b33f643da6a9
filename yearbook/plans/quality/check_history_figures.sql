SELECT country, year, rule, population, urban_population, urban_percent
FROM (
    SELECT *,
           population IS NULL OR population <= 0 AS no_population,
           urban_population IS NULL AS no_urban_population,
           urban_population > population AS urban_above_total,
           abs(urban_population / nullif(population, 0) * 100 - urban_percent) > 0.5
               AS percent_differs
    FROM {{current_history}}
)
UNPIVOT (
    is_broken FOR rule IN (no_population, no_urban_population, urban_above_total, percent_differs)
)
WHERE is_broken
