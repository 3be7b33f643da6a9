SELECT row_id, location, {{integer(period)}} AS year, {{number(value)}} AS physician_density
FROM physician_source
WHERE year IS NOT NULL AND physician_density IS NOT NULL
