SELECT *, 100 * adherents / nullif(sum(adherents) OVER (PARTITION BY year, continent), 0)
              AS share_percent
FROM (
    SELECT year, coalesce(continent, 'desconhecido') AS continent, religion_class,
           sum(adherents) AS adherents
    FROM {{current_religion_cells}} LEFT JOIN continent_lookup USING (country)
    WHERE ends_with(religion, '_all')
    GROUP BY ALL
)
