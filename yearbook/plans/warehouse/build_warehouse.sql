SELECT * REPLACE (nullif(country, '') AS country, nullif(continent, '') AS continent)
FROM {{described_facts}}
