SELECT country, ids.year, total_deaths AS toll, conflict_level
FROM {{current_row_ids}} AS ids JOIN {{classify_conflict}} USING (row_id)
WHERE source = 'conflict_source'
