-- The rows of predict_conflict_next_year, without the estimate.
SELECT present.country, present.year, (coming.toll >= 100)::INTEGER AS label,
       CASE WHEN label IS NULL THEN 'unlabelled' WHEN present.year <= 2014 THEN 'train'
            ELSE 'test' END AS split
FROM {{current_conflict}} AS present
LEFT JOIN {{current_conflict}} AS coming
    ON coming.country = present.country AND coming.year = present.year + 1
WHERE present.toll IS NOT NULL
