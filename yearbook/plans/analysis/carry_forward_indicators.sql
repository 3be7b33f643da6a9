SELECT base.country, base.year, physician_density, physicians.year AS physician_year, test_score,
       tests.year AS test_year
FROM {{current_history}} AS base
ASOF LEFT JOIN (FROM {{current_physicians}} WHERE physician_density IS NOT NULL) AS physicians
    ON base.country = physicians.country AND base.year >= physicians.year
ASOF LEFT JOIN (FROM {{current_test_scores}} WHERE test_score IS NOT NULL) AS tests
    ON base.country = tests.country AND base.year >= tests.year
