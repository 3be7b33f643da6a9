SELECT source, row_id, 'name_missing' AS rule, raw_name
FROM {{feed_rows}} WHERE coalesce(country, '') = ''
UNION
SELECT source, row_id, 'name_too_long', raw_name
FROM {{feed_rows}} WHERE length({{trimmed(raw_name)}}) > 200
UNION
SELECT source, row_id, 'year_missing', raw_name FROM {{feed_rows}} WHERE year IS NULL
