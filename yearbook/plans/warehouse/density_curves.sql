WITH cells AS (
    SELECT 'population' AS column_name, 30 AS bins, population::DOUBLE AS value FROM {{build_fact}}
    UNION ALL SELECT 'growth_rate', 20, growth_rate FROM {{build_fact}}
),
spans AS (
    SELECT column_name, min(value) AS low, max(value) AS high, (high - low) / bins AS bin_width,
           stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM cells GROUP BY column_name, bins HAVING low < high
),
grid AS (
    SELECT *, low + (high - low) * (point - 1) / 199 AS grid_value
    FROM (SELECT *, unnest(generate_series(1, 200))::INTEGER AS point FROM spans)
),
curves AS (
    SELECT column_name, point, grid_value,
           sum(exp(-pow((grid_value - value) / bandwidth, 2) / 2)
               / (bandwidth * sqrt(2 * pi())) * bin_width) AS height
    FROM grid JOIN cells USING (column_name)
    GROUP BY ALL
)
SELECT * REPLACE (if(height < 1e-9, 0, height) AS height) FROM curves
