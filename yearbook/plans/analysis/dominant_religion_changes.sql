SELECT country, year, religion_class, lag(year) OVER in_time AS previous_year,
       lag(religion_class) OVER in_time AS previous_class
FROM {{current_religion_cells}}
WHERE is_winner AND adherents > 0
WINDOW in_time AS (PARTITION BY country ORDER BY year)
QUALIFY religion_class != previous_class
