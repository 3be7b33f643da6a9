SELECT source, column_name, raw_text, count(*) AS row_count
FROM (
    SELECT 'gdp_source' AS source, 'ny_gdp_pcap_pp_kd' AS column_name, ny_gdp_pcap_pp_kd AS raw_text
    FROM gdp_source
    UNION ALL
    SELECT 'education_source', 'harmonized_test_scores', harmonized_test_scores
    FROM education_source
    UNION ALL
    SELECT 'life_source', 'life_expectancy_0__sex_total__age_0', life_expectancy_0__sex_total__age_0
    FROM life_source
    UNION ALL SELECT 'physician_source', 'period', period FROM physician_source
    UNION ALL SELECT 'physician_source', 'value', value FROM physician_source
    UNION ALL
    SELECT 'religion_source', name, value
    FROM (UNPIVOT religion_source ON COLUMNS(* EXCLUDE (row_id, year, state, code, fetched_at)))
)
WHERE raw_text IS NOT NULL AND {{number(raw_text)}} IS NULL
GROUP BY ALL
