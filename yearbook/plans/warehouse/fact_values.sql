-- Every numeric cell of the facts, null or not. A row of nulls names the columns if there are none.
SELECT fact_no, column_name, value
FROM (
    SELECT row_number() OVER () AS fact_no, COLUMNS(* EXCLUDE conflict_level)::DOUBLE
    FROM (FROM {{build_fact}} UNION ALL BY NAME SELECT NULL::INTEGER AS time_id)
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE fact_no)))
