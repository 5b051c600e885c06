SELECT * EXCLUDE (dimension)
FROM {survival_steps}
WHERE dimension = 'overall' OR (dimension = 'hiv_status' AND stratum IN ('Negative', 'Positive'))
