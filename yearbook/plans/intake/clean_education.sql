SELECT row_id, entity, code, year,
       (score - min(score) OVER ()) / nullif(max(score) OVER () - min(score) OVER (), 0) * 100
           AS education_score
FROM (SELECT *, {{number(harmonized_test_scores)}} AS score FROM education_source)
WHERE year IS NOT NULL AND score IS NOT NULL
