SELECT source, 'dim_place' AS dimension, country AS missing_key, count(*) AS row_count
FROM {{feed_rows}} ANTI JOIN {{build_dim_place}} USING (country)
WHERE source != 'history_archive' AND country != ''
GROUP BY ALL
UNION ALL
SELECT source, 'dim_time', year::VARCHAR, count(*)
FROM {{feed_rows}} ANTI JOIN {{build_dim_time}} USING (year)
WHERE year IS NOT NULL
GROUP BY ALL
