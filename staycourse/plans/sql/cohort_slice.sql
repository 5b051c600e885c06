SELECT treatment_id, patient_id, region, hiv_status, start_year, age, sex, outcome, dropout_month
FROM {imputed_cohort}
WHERE age BETWEEN 15 AND 80
