SELECT country, ids.year, religion, religion_class, adherents,
       row_number() OVER (PARTITION BY row_id ORDER BY adherents DESC, religion_id) = 1 AS is_winner
FROM {{current_row_ids}} AS ids JOIN {{religion_cells}} USING (row_id)
WHERE source = 'religion_source'
