SELECT row_id, religion, state, year, adherents, religion_class,
       CASE WHEN state IS NOT NULL AND year IS NOT NULL THEN first_value(religion) OVER (
           PARTITION BY state, year ORDER BY adherents DESC, religion_id
       ) END AS dominant_religion
FROM {{religion_cells}}
