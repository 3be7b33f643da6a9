SELECT * REPLACE (nullif(country, '') AS country)
FROM {{build_dim_place}}
WHERE coalesce(length(country), 0) <= 200 AND length(continent) <= 200
