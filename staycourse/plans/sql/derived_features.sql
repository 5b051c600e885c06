SELECT
    treatment_id,
    patient_id,
    dropout_label,
    CASE
        WHEN age NOT BETWEEN 1 AND 120 THEN NULL
        WHEN age <= 25 THEN '<25'
        WHEN age <= 35 THEN '25-35'
        WHEN age <= 50 THEN '35-50'
        WHEN age <= 65 THEN '50-65'
        WHEN age > 65 THEN '>65'
    END AS age_group,
    ((distance_km > 20) IS TRUE)::INTEGER AS far_from_clinic,
    ((distance_km > 40) IS TRUE)::INTEGER AS very_far,
    ((hiv_status = 'Positive') IS TRUE)::INTEGER AS hiv_positive,
    hiv_positive * far_from_clinic AS hiv_and_far,
    ((alcohol_use = 'Heavy') IS TRUE)::INTEGER AS heavy_alcohol,
    ((smoking = 'Current') IS TRUE)::INTEGER AS current_smoker,
    ((employment_status = 'Unemployed') IS TRUE)::INTEGER AS unemployed,
    ((education_level IN ('No Formal', 'None')) IS TRUE)::INTEGER AS no_education,
    ((drug_resistance IN ('MDR', 'XDR')) IS TRUE)::INTEGER AS mdr_xdr,
    CASE regimen
        WHEN 'HRZE/HRE' THEN 8 WHEN 'BPaL' THEN 18 WHEN 'BDQ/DLM/LZD' THEN 24 WHEN 'Other' THEN 9 ELSE 6
    END AS expected_months,
    coalesce(end_date - start_date, 0)::INTEGER AS days_on_treatment,
    year(start_date)::INTEGER AS start_year,
    quarter(start_date)::INTEGER AS start_quarter
FROM {closed_cohort}
