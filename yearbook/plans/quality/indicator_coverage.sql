WITH history_keys AS (
    SELECT DISTINCT country, year, (floor(year / 10) * 10)::INTEGER AS decade
    FROM {{feed_rows}}
    WHERE source = 'history_archive' AND country != '' AND year IS NOT NULL
),
asked AS (
    SELECT *, unnest(['gdp', 'education', 'life', 'mortality', 'physician', 'conflict', 'religion'])
                  || '_source' AS source
    FROM history_keys
)
SELECT source, decade, count(*) AS history_keys, count(is_found) AS matched_keys,
       100 * count(is_found) / count(*) AS coverage_percent
FROM asked
LEFT JOIN (SELECT DISTINCT source, country, year, true AS is_found FROM {{conform_sources}})
    USING (source, country, year)
GROUP BY ALL
