SELECT *
FROM {{build_fact}}
JOIN {{build_dim_time}} USING (time_id)
JOIN {{build_dim_place}} USING (place_id)
JOIN {{build_dim_religion}} USING (religion_id)
