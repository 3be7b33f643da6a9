SELECT country, ids.year, {{number(harmonized_test_scores)}} AS test_score
FROM {{current_row_ids}} AS ids JOIN education_source USING (row_id)
WHERE source = 'education_source'
