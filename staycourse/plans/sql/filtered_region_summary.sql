SELECT
    filter_id,
    region,
    count(*) AS n_patients,
    round_even(1000 * sum(dropout_label) / count(*), 0) / 10 AS dropout_pct,
    round_even(1000 * sum(hiv_positive) / count(*), 0) / 10 AS hiv_pct,
    avg(distance_km) AS avg_distance,
    avg(age) AS avg_age,
    avg(attendance_rate_pct) AS avg_attendance,
    CASE
        WHEN 100 * sum(dropout_label) / count(*) > 18 THEN 'red'
        WHEN 100 * sum(dropout_label) / count(*) > 14 THEN 'orange'
        ELSE 'green'
    END AS alert_band
FROM {filtered_cohort}
LEFT JOIN {early_visit_metrics} USING (patient_id)
GROUP BY filter_id, region
