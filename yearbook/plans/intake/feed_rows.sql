-- The identifying columns of every raw row of every feed.
SELECT *, {{name_key(raw_name)}} AS country
FROM (
    SELECT 'history_archive' AS source, row_id, country AS raw_name, NULL::VARCHAR AS code, year,
           fetched_at
    FROM history_archive
    UNION ALL SELECT 'gdp_source', row_id, entity, code, year, fetched_at FROM gdp_source
    UNION ALL SELECT 'education_source', row_id, entity, code, year, fetched_at
              FROM education_source
    UNION ALL SELECT 'life_source', row_id, entity, code, year, fetched_at FROM life_source
    UNION ALL SELECT 'mortality_source', row_id, country_name, code, year, fetched_at
              FROM mortality_source
    UNION ALL SELECT 'physician_source', row_id, location, code, {{integer(period)}}, fetched_at
              FROM physician_source
    UNION ALL SELECT 'conflict_source', row_id, entity, code, year, fetched_at FROM conflict_source
    UNION ALL SELECT 'religion_source', row_id, state, code, year, fetched_at FROM religion_source
)
