SELECT
    treatment_id,
    patient_id,
    CASE region
        WHEN 'North' THEN 22 WHEN 'South' THEN 12 WHEN 'East' THEN 18 WHEN 'West' THEN 20 WHEN 'Central' THEN 10
    END
        + if(hiv_status = 'Positive', 8, 0)
        + if(distance_km > 20, 6, 0)
        + if(age < 30, 5, 0)
        + if(alcohol_use = 'Heavy', 10, 0)
        + if(employment_status = 'Unemployed', 5, 0)
        + if(previous_tb, 4, 0)
        + if(drug_resistance IN ('MDR', 'XDR'), 8, 0)
        + if(education_level IN ('No Formal', 'None'), 4, 0)
        + if(smoking = 'Current', 3, 0)
        - if(supporter = 'CHW', 7, 0)
        - if(supporter = 'Family', 4, 0)
        - if(dot_method = 'In-person', 5, 0)
        - if(education_level = 'Tertiary', 4, 0) AS points,
    CASE WHEN points < 2 THEN 2 WHEN points > 95 THEN 95 ELSE points END / 100 AS risk_score
FROM treatments
JOIN patients USING (patient_id)
