SELECT row_id, country_name AS entity, year, {{finite(death_rate)}} AS mortality_rate
FROM mortality_source
WHERE year IS NOT NULL AND sex = 'All' AND age_group_code = 'Age_all'
