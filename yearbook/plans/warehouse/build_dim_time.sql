SELECT row_number() OVER (ORDER BY year)::INTEGER AS time_id, year,
       (floor(year / 10) * 10)::INTEGER AS decade
FROM (SELECT DISTINCT year FROM history_archive WHERE year IS NOT NULL)
