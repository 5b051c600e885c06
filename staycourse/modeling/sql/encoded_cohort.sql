SELECT
    * REPLACE (
        coalesce(age, 0) AS age,
        coalesce(distance_km, 0) AS distance_km,
        coalesce(household_contacts, 0) AS household_contacts,
        expected_months::DOUBLE AS expected_months,
        coalesce(accessibility_score, 0) AS accessibility_score
    ),
    dense_rank() OVER (ORDER BY sex)::INTEGER - 1 AS sex_enc,
    dense_rank() OVER (ORDER BY region)::INTEGER - 1 AS region_enc,
    dense_rank() OVER (ORDER BY education_level)::INTEGER - 1 AS education_level_enc,
    dense_rank() OVER (ORDER BY employment_status)::INTEGER - 1 AS employment_status_enc,
    dense_rank() OVER (ORDER BY hiv_status)::INTEGER - 1 AS hiv_status_enc,
    dense_rank() OVER (ORDER BY alcohol_use)::INTEGER - 1 AS alcohol_use_enc,
    dense_rank() OVER (ORDER BY smoking)::INTEGER - 1 AS smoking_enc,
    dense_rank() OVER (ORDER BY tb_type)::INTEGER - 1 AS tb_type_enc,
    dense_rank() OVER (ORDER BY drug_resistance)::INTEGER - 1 AS drug_resistance_enc,
    dense_rank() OVER (ORDER BY regimen)::INTEGER - 1 AS regimen_enc,
    dense_rank() OVER (ORDER BY supporter)::INTEGER - 1 AS supporter_enc,
    dense_rank() OVER (ORDER BY dot_method)::INTEGER - 1 AS dot_method_enc,
    dense_rank() OVER (ORDER BY age_group)::INTEGER - 1 AS age_group_enc
FROM {imputed_cohort}
