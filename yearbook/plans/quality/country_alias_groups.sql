WITH RECURSIVE codes AS (
    SELECT DISTINCT country, nullif({{trimmed(code)}}, '') AS code
    FROM {{feed_rows}} WHERE country != ''
),
reachable (country, other) AS (
    SELECT country, country FROM codes
    UNION
    SELECT reachable.country, there.country
    FROM reachable
    JOIN codes AS here ON here.country = reachable.other
    JOIN codes AS there ON there.code = here.code
)
SELECT country, min(other) AS group_name, count(DISTINCT other) AS group_size
FROM reachable
GROUP BY country
