SELECT time_id, place_id, religion_id, conflict_level, count(*) AS row_count,
       count(DISTINCT fact) AS distinct_rows
FROM {{build_fact}} AS fact
GROUP BY ALL
HAVING count(*) > 1
