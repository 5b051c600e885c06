SELECT
    treatment_id,
    patient_id,
    (distance_km IS NULL)::INTEGER AS distance_km_missing,
    (household_contacts IS NULL)::INTEGER AS household_contacts_missing,
    (alcohol_use IS NULL)::INTEGER AS alcohol_use_missing,
    (education_level IS NULL)::INTEGER AS education_level_missing,
    distance_km_missing AS accessibility_score_missing,
    2 * distance_km_missing + household_contacts_missing + alcohol_use_missing + education_level_missing AS n_missing
FROM {closed_cohort}
