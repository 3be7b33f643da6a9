SELECT country, ids.year, row_id,
       {{number(life_expectancy_0__sex_total__age_0)}} AS life_expectancy
FROM {{current_row_ids}} AS ids JOIN life_source USING (row_id)
WHERE source = 'life_source'
