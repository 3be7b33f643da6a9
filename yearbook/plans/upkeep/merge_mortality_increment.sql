SELECT row_id, country, district, year, sex, age_group_code, deaths, death_rate,
       CASE WHEN fetched_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 'kept'
            WHEN first_fetched_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 'updated'
            ELSE 'inserted' END AS action
FROM {{current_mortality}}
