SELECT
    filter_id,
    count(treatment_id) AS n_total,
    count(*) FILTER (outcome = 'Defaulted') AS n_dropouts,
    count(*) FILTER (outcome IN ('Cured', 'Treatment Completed')) AS n_success,
    count(*) FILTER (outcome = 'Died') AS n_died,
    count(*) FILTER (outcome = 'Treatment Failed') AS n_failed,
    100 * n_dropouts / nullif(n_total, 0) AS dropout_pct,
    100 * n_success / nullif(n_total, 0) AS success_pct,
    dropout_pct - 15 AS dropout_gap,
    success_pct - 85 AS success_gap
FROM dashboard_filters
LEFT JOIN {filtered_cohort} USING (filter_id)
GROUP BY filter_id
