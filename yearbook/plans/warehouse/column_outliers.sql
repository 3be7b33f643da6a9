WITH fences AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM {{fact_values}} GROUP BY column_name
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY value) AS outlier_rank,
       value, count(*) AS row_count, lower_fence, upper_fence
FROM {{fact_values}} JOIN fences USING (column_name)
WHERE value < lower_fence - 1e-9 OR value > upper_fence + 1e-9
GROUP BY column_name, value, lower_fence, upper_fence
