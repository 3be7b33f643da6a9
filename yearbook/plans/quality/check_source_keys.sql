SELECT source, country, year, count(*) AS row_count
FROM (
    SELECT source, country, year FROM {{conform_sources}}
    UNION ALL
    SELECT source, country, year FROM {{feed_rows}} WHERE source = 'history_archive'
)
WHERE country != '' AND year IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
