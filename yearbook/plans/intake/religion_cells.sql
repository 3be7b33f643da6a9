-- One row per wide row and count column.
SELECT row_id, state, year, religion_id, religion, religion_class,
       coalesce({{number(cell)}}, 0) AS adherents
FROM religion_source
UNPIVOT INCLUDE NULLS (
    cell FOR religion IN (COLUMNS(* EXCLUDE (row_id, year, state, code, fetched_at)))
)
JOIN {{build_dim_religion}} USING (religion)
