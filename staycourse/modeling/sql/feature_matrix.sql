SELECT
    treatment_id,
    patient_id,
    [
        age, distance_km, household_contacts, expected_months, accessibility_score,
        diabetes, previous_tb, hiv_positive, far_from_clinic, very_far, hiv_and_far,
        heavy_alcohol, current_smoker, unemployed, no_education, mdr_xdr,
        sex_enc, region_enc, education_level_enc, employment_status_enc, hiv_status_enc, alcohol_use_enc, smoking_enc,
        tb_type_enc, drug_resistance_enc, regimen_enc, supporter_enc, dot_method_enc, age_group_enc
    ]::DOUBLE[] AS features,
    dropout_label
FROM {encoded_cohort}
