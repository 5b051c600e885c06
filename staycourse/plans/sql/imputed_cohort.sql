-- The cohort with its derived features; missing numbers take the median and missing categories 'Unknown'.
SELECT * REPLACE (
    coalesce(age::DOUBLE, median(age::DOUBLE) OVER ()) AS age,
    coalesce(distance_km::DOUBLE, median(distance_km::DOUBLE) OVER ()) AS distance_km,
    coalesce(household_contacts::DOUBLE, median(household_contacts::DOUBLE) OVER ()) AS household_contacts,
    coalesce(accessibility_score, median(accessibility_score) OVER ()) AS accessibility_score,
    (diabetes IS TRUE)::INTEGER AS diabetes,
    (previous_tb IS TRUE)::INTEGER AS previous_tb,
    coalesce(sex, 'Unknown') AS sex,
    coalesce(region, 'Unknown') AS region,
    coalesce(education_level, 'Unknown') AS education_level,
    coalesce(employment_status, 'Unknown') AS employment_status,
    coalesce(hiv_status, 'Unknown') AS hiv_status,
    coalesce(alcohol_use, 'Unknown') AS alcohol_use,
    coalesce(smoking, 'Unknown') AS smoking,
    coalesce(tb_type, 'Unknown') AS tb_type,
    coalesce(drug_resistance, 'Unknown') AS drug_resistance,
    coalesce(regimen, 'Unknown') AS regimen,
    coalesce(supporter, 'Unknown') AS supporter,
    coalesce(dot_method, 'Unknown') AS dot_method,
    coalesce(age_group, 'Unknown') AS age_group
)
FROM {closed_cohort}
JOIN {derived_features} USING (treatment_id, patient_id, dropout_label)
JOIN {access_scores} USING (treatment_id, patient_id)
