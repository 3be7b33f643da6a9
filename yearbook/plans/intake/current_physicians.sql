SELECT country, year, {{number(value)}} AS physician_density
FROM {{current_row_ids}} JOIN physician_source USING (row_id)
WHERE source = 'physician_source'
