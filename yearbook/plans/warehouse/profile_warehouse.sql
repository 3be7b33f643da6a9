-- A row of nulls, which the counts leave out, makes the columns of an empty table appear.
WITH cells AS (
    SELECT 'dim_time' AS table_name, * FROM (UNPIVOT (
        SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
        FROM (FROM {{build_dim_time}} UNION ALL BY NAME SELECT NULL::INTEGER AS time_id)
    ) ON COLUMNS(*))
    UNION ALL SELECT 'dim_place', * FROM (UNPIVOT (
        SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
        FROM (FROM {{build_dim_place}} UNION ALL BY NAME SELECT NULL::INTEGER AS place_id)
    ) ON COLUMNS(*))
    UNION ALL SELECT 'dim_religion', * FROM (UNPIVOT (
        SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
        FROM (FROM {{build_dim_religion}} UNION ALL BY NAME SELECT NULL::INTEGER AS religion_id)
    ) ON COLUMNS(*))
    UNION ALL SELECT 'fact_population', * FROM (UNPIVOT (
        SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
        FROM (FROM {{build_fact}} UNION ALL BY NAME SELECT NULL::INTEGER AS time_id)
    ) ON COLUMNS(*))
),
typed AS (
    SELECT table_name, name AS column_name, value[2] AS cell,
           CASE value[1] WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                ELSE lower(value[1]) END AS data_type,
           CASE WHEN data_type != 'string' THEN try_cast(cell AS DOUBLE) END AS figure
    FROM cells
)
SELECT table_name, column_name, data_type, count(*) - 1 AS row_count, count(cell) AS non_null_count,
       row_count - count(cell) AS null_count, avg(figure) AS mean, stddev_samp(figure) AS std_dev,
       min(figure) AS min_value, quantile_cont(figure, 0.25) AS q1,
       quantile_cont(figure, 0.5) AS median, quantile_cont(figure, 0.75) AS q3,
       max(figure) AS max_value
FROM typed
GROUP BY table_name, column_name, data_type
