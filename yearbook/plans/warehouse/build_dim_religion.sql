WITH counted AS (
    SELECT list(column_name) || ['nao_informado'] AS religions
    FROM (DESCRIBE SELECT * EXCLUDE (row_id, year, state, code, fetched_at) FROM religion_source)
)
SELECT religion_id::INTEGER AS religion_id, religion,
       CASE WHEN religion LIKE 'christianity%' THEN 'Cristão'
            WHEN religion LIKE 'judaism%' THEN 'Judaico'
            WHEN religion LIKE 'islam%' THEN 'Muçulmano'
            WHEN religion LIKE 'buddhism%' THEN 'Budista'
            WHEN religion LIKE 'hinduism%' THEN 'Hindu'
            WHEN religion ~ '(shinto|taoism|jainism|confucianism|animism)_all' THEN 'Tradicionais'
            WHEN religion LIKE 'noreligion%' THEN 'Secular/Não Religioso'
            WHEN religion = 'nao_informado' THEN 'Não Informado'
            ELSE 'Outros' END AS religion_class
FROM (
    SELECT generate_subscripts(religions, 1) AS religion_id, unnest(religions) AS religion
    FROM counted
)
