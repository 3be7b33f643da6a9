WITH measures AS MATERIALIZED (FROM {{fact_values}} WHERE NOT ends_with(column_name, '_id')),
pairs AS (
    SELECT a.column_name AS measure_a, b.column_name AS measure_b,
           a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM measures AS a JOIN measures AS b USING (fact_no)
)
SELECT measure_a, measure_b, count(x) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY ALL
