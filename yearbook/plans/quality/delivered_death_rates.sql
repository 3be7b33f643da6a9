-- The values whose quartiles approx_mortality_quartiles estimates.
SELECT {{name_key(country_name)}} AS country, list(death_rate ORDER BY death_rate) AS rates
FROM mortality_source
WHERE country != '' AND isfinite(death_rate)
GROUP BY country
