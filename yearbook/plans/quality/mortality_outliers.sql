SELECT row_id, country, age_group_code, year, death_rate, q1, q3
FROM {{current_mortality}}
JOIN (
    SELECT country, age_group_code, quantile_cont(death_rate, 0.25) AS q1,
           quantile_cont(death_rate, 0.75) AS q3
    FROM {{current_mortality}} GROUP BY ALL
) USING (country, age_group_code)
WHERE greatest(q1 - death_rate, death_rate - q3) - 1.5 * (q3 - q1) > 1e-9
