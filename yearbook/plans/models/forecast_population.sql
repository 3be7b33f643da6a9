WITH points AS (
    SELECT country, year, ln(population) AS level, max(year) OVER (PARTITION BY country) AS last_year,
           pow(0.5, (last_year - year) / 5) AS weight
    FROM {{current_history}} WHERE population > 0
),
centres AS (
    SELECT country, weighted_avg(year, weight) AS mid_year, weighted_avg(level, weight) AS mid_level
    FROM points GROUP BY country HAVING count(*) > 1
),
fits AS (
    SELECT country, last_year, mid_year, mid_level, count(*) AS observations,
           sum(weight * (year - mid_year) * (level - mid_level))
               / sum(weight * pow(year - mid_year, 2)) AS slope
    FROM points JOIN centres USING (country) GROUP BY ALL
)
SELECT country, observations, last_year, last_year + 5 AS forecast_year,
       if(abs(100 * (exp(slope) - 1)) <= 1e-6, 0, 100 * (exp(slope) - 1)) AS trend_percent,
       exp(mid_level + slope * (forecast_year - mid_year)) AS forecast_population
FROM fits
