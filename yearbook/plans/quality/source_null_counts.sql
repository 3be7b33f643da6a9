-- A row of nulls, which the counts leave out, makes the columns of an empty table appear.
WITH padding AS (SELECT NULL::BIGINT AS row_id),
cells AS (
    SELECT 'history_archive' AS source, * FROM (UNPIVOT (
        SELECT [COLUMNS(*)::VARCHAR] FROM (FROM history_archive UNION ALL BY NAME FROM padding)
    ) ON COLUMNS(*))
    UNION ALL SELECT 'gdp_source', * FROM (UNPIVOT (
        SELECT [COLUMNS(*)::VARCHAR] FROM (FROM gdp_source UNION ALL BY NAME FROM padding)
    ) ON COLUMNS(*))
    UNION ALL SELECT 'education_source', * FROM (UNPIVOT (
        SELECT [COLUMNS(*)::VARCHAR] FROM (FROM education_source UNION ALL BY NAME FROM padding)
    ) ON COLUMNS(*))
    UNION ALL SELECT 'life_source', * FROM (UNPIVOT (
        SELECT [COLUMNS(*)::VARCHAR] FROM (FROM life_source UNION ALL BY NAME FROM padding)
    ) ON COLUMNS(*))
    UNION ALL SELECT 'mortality_source', * FROM (UNPIVOT (
        SELECT [COLUMNS(*)::VARCHAR] FROM (FROM mortality_source UNION ALL BY NAME FROM padding)
    ) ON COLUMNS(*))
    UNION ALL SELECT 'physician_source', * FROM (UNPIVOT (
        SELECT [COLUMNS(*)::VARCHAR] FROM (FROM physician_source UNION ALL BY NAME FROM padding)
    ) ON COLUMNS(*))
    UNION ALL SELECT 'conflict_source', * FROM (UNPIVOT (
        SELECT [COLUMNS(*)::VARCHAR] FROM (FROM conflict_source UNION ALL BY NAME FROM padding)
    ) ON COLUMNS(*))
    UNION ALL SELECT 'religion_source', * FROM (UNPIVOT (
        SELECT [COLUMNS(*)::VARCHAR] FROM (FROM religion_source UNION ALL BY NAME FROM padding)
    ) ON COLUMNS(*))
)
SELECT source, name AS column_name, count(*) - 1 AS row_count,
       row_count - count(cell) AS null_count,
       count(*) FILTER ({{trimmed(cell)}} = '') AS blank_count
FROM (SELECT *, value[1] AS cell FROM cells)
GROUP BY source, name
