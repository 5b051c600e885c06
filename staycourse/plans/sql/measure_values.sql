-- The non-null values of the six continuous risk factors, one row per treatment and variable.
SELECT treatment_id, dropout_label, variable, value
FROM (
    UNPIVOT (FROM {imputed_cohort} LEFT JOIN {early_visit_metrics} USING (patient_id))
    ON age, distance_km, household_contacts, attendance_rate_pct, avg_adherence, n_severe_side_effects
    INTO NAME variable VALUE value
)
