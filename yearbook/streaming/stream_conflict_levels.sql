SELECT year, conflict_level, count(*) AS countries, coalesce(sum(toll), 0)::BIGINT AS total_deaths
FROM {{current_conflict}}
GROUP BY ALL
