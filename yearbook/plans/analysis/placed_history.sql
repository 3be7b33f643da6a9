SELECT * REPLACE (coalesce(continent, 'desconhecido') AS continent)
FROM {{current_history}} LEFT JOIN continent_lookup USING (country)
WHERE population IS NOT NULL
