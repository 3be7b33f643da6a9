SELECT religion_class, continent, avg(mortality_rate) AS mean_mortality
FROM {{described_facts}}
GROUP BY ALL
