SELECT row_id, entity, code, year,
       {{number(life_expectancy_0__sex_total__age_0)}} AS life_expectancy
FROM life_source
WHERE year IS NOT NULL AND life_expectancy IS NOT NULL
