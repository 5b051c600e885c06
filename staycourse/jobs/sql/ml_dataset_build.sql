SELECT
    c.*,
    v.* EXCLUDE (patient_id),
    smear_baseline,
    xray_baseline,
    cd4_baseline AS cd4_count,
    viral_load_baseline AS viral_load,
    smear_month2
FROM {encoded_cohort} AS c
LEFT JOIN {early_visit_metrics} AS v ON v.patient_id = c.patient_id
LEFT JOIN {lab_checkpoints} AS l ON l.patient_id = c.patient_id
