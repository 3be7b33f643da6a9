WITH onsets AS (
    SELECT outbreak.country, outbreak.year AS onset_year, gdp_per_capita AS baseline
    FROM {{current_conflict}} AS calm
    JOIN {{current_gdp}} USING (country, year)
    JOIN {{current_conflict}} AS outbreak
        ON outbreak.country = calm.country AND outbreak.year = calm.year + 1
    WHERE outbreak.toll >= 1000 AND calm.toll < 1000 AND gdp_per_capita > 0
),
levels AS (
    SELECT year - onset_year AS year_offset, 100 * gdp_per_capita / baseline AS gdp_index
    FROM onsets JOIN {{current_gdp}} USING (country)
)
SELECT year_offset::INTEGER AS year_offset, count(gdp_index) AS onsets,
       avg(gdp_index) AS mean_gdp_index
FROM generate_series(-3, 5) AS offsets (year_offset) LEFT JOIN levels USING (year_offset)
GROUP BY ALL
