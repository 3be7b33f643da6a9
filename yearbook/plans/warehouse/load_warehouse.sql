SELECT *
FROM {{build_fact}}
WHERE place_id IN (SELECT place_id FROM {{loaded_places}})
QUALIFY count(*) OVER (PARTITION BY time_id, place_id, religion_id, conflict_level) = 1
