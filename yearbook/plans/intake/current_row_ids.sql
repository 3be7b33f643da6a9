-- The latest row per country and year of each feed that has no finer grain.
SELECT source, row_id, country, year
FROM {{feed_rows}}
WHERE source != 'mortality_source' AND country != '' AND year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source, country, year ORDER BY fetched_at DESC, row_id DESC
) = 1
