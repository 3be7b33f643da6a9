SELECT year, continent,
       row_number() OVER (PARTITION BY year, continent ORDER BY population DESC, country)::INTEGER
           AS size_rank,
       country, population
FROM {{placed_history}}
QUALIFY size_rank <= 10
