SELECT year, religion_class, 100 * avg(urban_population / nullif(population, 0)) AS urban_rate
FROM {{described_facts}}
GROUP BY ALL
