SELECT ids.country, ids.year, population, {{finite(growth_rate)}} AS growth_rate,
       {{finite(urban_percent)}} AS urban_percent, urban_population
FROM {{current_row_ids}} AS ids JOIN history_archive USING (row_id)
WHERE source = 'history_archive'
