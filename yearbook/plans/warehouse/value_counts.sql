SELECT column_name, label, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label)::INTEGER
           AS frequency_rank
FROM (
    SELECT 'continent' AS column_name, continent AS label FROM {{build_dim_place}}
    UNION ALL SELECT 'religion_class', religion_class FROM {{build_dim_religion}}
    UNION ALL SELECT 'conflict_level', conflict_level FROM {{build_fact}}
)
GROUP BY column_name, label
