WITH reports AS (
    SELECT {{name_key(entity)}} AS country, year, fetched_at,
           {{number(ny_gdp_pcap_pp_kd)}} AS gdp_per_capita
    FROM gdp_source
    WHERE country != '' AND year IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY country, year, fetched_at)
),
changes AS (
    SELECT * FROM reports
    WINDOW in_time AS (PARTITION BY country, year ORDER BY fetched_at)
    QUALIFY row_number() OVER in_time = 1
         OR gdp_per_capita IS DISTINCT FROM lag(gdp_per_capita) OVER in_time
)
SELECT country, year, (row_number() OVER in_time)::INTEGER AS version, gdp_per_capita,
       fetched_at AS valid_from, lead(fetched_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY country, year ORDER BY fetched_at)
