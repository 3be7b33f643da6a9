SELECT country, district, year, sex,
       max(deaths) FILTER (age_group_code = 'Age_all') AS reported_deaths,
       sum(deaths) FILTER (age_group_code != 'Age_all')::BIGINT AS summed_deaths,
       reported_deaths - summed_deaths AS difference
FROM {{current_mortality}}
WHERE age_group_code IN ('Age_all', 'Age_unknown')
   OR age_group_code IN (SELECT age_group_code FROM {{standard_population}})
GROUP BY country, district, year, sex
HAVING count(deaths) FILTER (age_group_code != 'Age_unknown') = 7 AND difference != 0
