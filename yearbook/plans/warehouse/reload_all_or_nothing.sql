WITH sizes AS (
    SELECT 'dim_time' AS table_name, count(*) AS offered, count(*) AS sound FROM {{build_dim_time}}
    UNION ALL
    SELECT 'dim_place', count(*), (SELECT count(*) FROM {{loaded_places}}) FROM {{build_dim_place}}
    UNION ALL
    SELECT 'dim_religion', count(*), count(*) FROM {{build_dim_religion}}
    UNION ALL
    SELECT 'fact_population', count(*), (SELECT count(*) FROM {{load_warehouse}})
    FROM {{build_fact}}
)
SELECT 1 AS attempt, table_name, sound AS offered_rows, true AS accepted, sound AS stored_rows
FROM sizes
UNION ALL
SELECT 2, table_name, offered, bool_and(offered = sound) OVER (), sound FROM sizes
