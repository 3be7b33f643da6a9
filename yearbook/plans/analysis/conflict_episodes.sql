SELECT country, min(year) AS start_year, max(year) AS end_year, sum(toll)::BIGINT AS total_deaths,
       first(year ORDER BY toll DESC, year) AS peak_year,
       first(conflict_level ORDER BY toll DESC) AS peak_level
FROM (
    SELECT *, year - row_number() OVER (PARTITION BY country ORDER BY year) AS episode
    FROM {{current_conflict}} WHERE toll >= 100
)
GROUP BY country, episode
