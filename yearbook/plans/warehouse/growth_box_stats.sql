WITH boxes AS (
    SELECT conflict_level, quantile_cont(growth_rate, 0.25) AS q1,
           quantile_cont(growth_rate, 0.5) AS median, quantile_cont(growth_rate, 0.75) AS q3
    FROM {{build_fact}} GROUP BY ALL
),
marked AS (
    SELECT *, greatest(q1 - growth_rate, growth_rate - q3) - 1.5 * (q3 - q1) > 1e-9 AS is_outlier
    FROM {{build_fact}} JOIN boxes USING (conflict_level)
)
SELECT conflict_level, count(*) AS row_count, q1, median, q3,
       min(growth_rate) FILTER (NOT is_outlier) AS lower_whisker,
       max(growth_rate) FILTER (NOT is_outlier) AS upper_whisker,
       count(*) FILTER (is_outlier) AS outlier_count
FROM marked
GROUP BY ALL
