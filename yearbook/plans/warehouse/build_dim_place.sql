SELECT row_number() OVER (ORDER BY first_row_id)::INTEGER AS place_id, country,
       coalesce(continent, 'desconhecido') AS continent
FROM (
    SELECT {{name_key(country)}} AS country, min(row_id) AS first_row_id
    FROM history_archive WHERE year IS NOT NULL GROUP BY 1
)
LEFT JOIN continent_lookup USING (country)
