SELECT country, district, year, max(rate) FILTER (sex = 'All') AS rate_all,
       max(rate) FILTER (sex = 'Male') AS rate_male,
       max(rate) FILTER (sex = 'Female') AS rate_female,
       rate_male / nullif(rate_female, 0) AS sex_ratio
FROM (
    SELECT country, district, year, sex,
           CASE WHEN count(death_rate) = 6 THEN sum(death_rate * weight) END AS rate
    FROM {{current_mortality}} JOIN {{standard_population}} USING (age_group_code)
    WHERE sex IN ('All', 'Male', 'Female')
    GROUP BY ALL
)
GROUP BY country, district, year
