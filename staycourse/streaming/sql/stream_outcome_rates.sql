SELECT
    coalesce(region, 'Unknown') AS region,
    count(*) AS n_closed,
    count(*) FILTER (outcome = 'Defaulted') AS n_dropouts,
    count(*) FILTER (outcome IN ('Cured', 'Treatment Completed')) AS n_success,
    100 * n_dropouts / n_closed AS dropout_pct,
    100 * n_success / n_closed AS success_pct
FROM {treatment_outcome_upsert}
JOIN patients USING (patient_id)
WHERE outcome NOT IN ('Still on Treatment', 'Transferred Out')
GROUP BY 1
