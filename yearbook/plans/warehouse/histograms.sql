WITH cells AS (
    SELECT 'year' AS column_name, 20 AS bins, year::DOUBLE AS value FROM {{build_dim_time}}
    UNION ALL SELECT 'population', 30, population FROM {{build_fact}}
    UNION ALL SELECT 'growth_rate', 20, growth_rate FROM {{build_fact}}
),
spans AS (
    SELECT column_name, bins, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS low, max(value) + margin AS high
    FROM cells GROUP BY column_name, bins
),
edges AS (
    SELECT *, (high - low) / bins AS width, low + (bin - 1) * width AS lower_edge,
           low + bin * width AS upper_edge
    FROM (SELECT *, unnest(generate_series(1, bins))::INTEGER AS bin FROM spans)
)
SELECT column_name, bin, lower_edge, upper_edge,
       count(*) FILTER (
           value >= lower_edge - 1e-9 * width AND (value < upper_edge - 1e-9 * width OR bin = bins)
       ) AS row_count
FROM edges JOIN cells USING (column_name, bins)
GROUP BY ALL
