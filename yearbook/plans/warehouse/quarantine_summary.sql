SELECT table_name, rule, count(*) AS row_count
FROM (
    SELECT 'dim_place' AS table_name, 'too_long:country' AS rule
    FROM {{build_dim_place}} WHERE length(country) > 200
    UNION ALL
    SELECT 'dim_place', 'too_long:continent' FROM {{build_dim_place}} WHERE length(continent) > 200
    UNION ALL
    SELECT 'fact_population', 'foreign_key:place_id'
    FROM {{build_fact}} ANTI JOIN {{loaded_places}} USING (place_id)
    UNION ALL
    SELECT 'fact_population', 'primary_key'
    FROM {{build_fact}}
    QUALIFY count(*) OVER (PARTITION BY time_id, place_id, religion_id, conflict_level) > 1
)
GROUP BY ALL
