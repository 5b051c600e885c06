WITH cells AS (
    SELECT treatment_id, variable, value::DOUBLE AS value
    FROM (FROM {imputed_cohort} LEFT JOIN {early_visit_metrics} USING (patient_id))
    UNPIVOT INCLUDE NULLS (value FOR variable IN (
        age, distance_km, household_contacts, attendance_rate_pct, avg_adherence, n_severe_side_effects,
        far_from_clinic, hiv_positive, heavy_alcohol, mdr_xdr, support_score, dropout_label
    ))
)
SELECT
    a.variable AS variable_a,
    b.variable AS variable_b,
    count(a.value + b.value) AS n_pairs,
    if(isfinite(corr(a.value, b.value)), corr(a.value, b.value), NULL) AS r
FROM cells AS a
JOIN cells AS b USING (treatment_id)
GROUP BY a.variable, b.variable
