SELECT row_id, {{name_key(country_name)}} AS country, district, year, sex, age_group_code, deaths,
       {{finite(death_rate)}} AS death_rate, fetched_at,
       min(fetched_at) OVER same_key AS first_fetched_at
FROM mortality_source
WHERE country != '' AND year IS NOT NULL
WINDOW same_key AS (PARTITION BY country, year, district, sex, age_group_code)
QUALIFY row_number() OVER (same_key ORDER BY fetched_at DESC, row_id DESC) = 1
