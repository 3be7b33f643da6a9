SELECT age_group_code, weight::DOUBLE AS weight
FROM (
    VALUES ('Age00_04', 0.09), ('Age05_14', 0.17), ('Age15_34', 0.32), ('Age35_54', 0.25),
           ('Age55_74', 0.14), ('Age75_over', 0.03)
) AS bands (age_group_code, weight)
