-- The rows of impute_physician_density, without the estimate.
SELECT country, year, physician_density AS observed,
       CASE WHEN observed IS NULL THEN 'missing' WHEN year % 5 = 0 THEN 'test' ELSE 'train' END
           AS split
FROM {{current_wealth_and_health}} LEFT JOIN {{current_physicians}} USING (country, year)
WHERE gdp_per_capita > 0
