SELECT time_id, place_id, religion_id, panel.* EXCLUDE (row_id, country, year, religion)
FROM {{integrate_panel}} AS panel
JOIN {{build_dim_time}} AS years ON years.year = panel.year
JOIN {{build_dim_place}} AS places ON places.country IS NOT DISTINCT FROM panel.country
JOIN {{build_dim_religion}} AS faiths ON faiths.religion = coalesce(panel.religion, 'nao_informado')
