SELECT coalesce({{name_key(country_name)}}, '') AS country,
       make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, count(*) AS row_count,
       count(*) FILTER (sex = 'All' AND age_group_code = 'Age_all') AS all_ages_rows,
       count(*) - count({{finite(death_rate)}}) AS missing_rates
FROM (SELECT DISTINCT * FROM mortality_source)
GROUP BY ALL
