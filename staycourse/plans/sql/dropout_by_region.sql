SELECT
    region,
    count(*) AS total_patients,
    sum(dropout_label)::BIGINT AS n_dropouts,
    round(10000 * n_dropouts / total_patients) / 100 AS dropout_rate_pct,
    round(10 * sum(age) / count(age)) / 10 AS avg_age,
    round((100 * sum(distance_km))::BIGINT / (10 * count(distance_km))) / 10 AS avg_distance_km,
    count(*) FILTER (hiv_status = 'Positive') AS n_hiv_positive
FROM {closed_cohort}
GROUP BY region
ORDER BY dropout_rate_pct DESC, region NULLS FIRST
