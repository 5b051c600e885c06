-- One row per input row and rule, saying whether the row breaks it.
WITH checks AS (
    SELECT 'patients' AS table_name, patient_id AS row_id, unnest([
        ('registration_date', 'required', registration_date IS NULL),
        ('age', 'required', age IS NULL),
        ('sex', 'required', sex IS NULL),
        ('region', 'required', region IS NULL),
        ('age', 'range', age < 0 OR age > 120),
        ('region', 'length', length(region) > 50),
        ('district', 'length', length(district) > 100),
        ('sex', 'listed', sex NOT IN ('Male', 'Female')),
        ('education_level', 'listed', education_level NOT IN ('None', 'Primary', 'Secondary', 'Tertiary')),
        ('employment_status', 'listed',
            employment_status NOT IN ('Employed', 'Unemployed', 'Informal', 'Student', 'Retired')),
        ('hiv_status', 'listed', hiv_status NOT IN ('Positive', 'Negative', 'Unknown')),
        ('alcohol_use', 'listed', alcohol_use NOT IN ('None', 'Occasional', 'Heavy')),
        ('smoking', 'listed', smoking NOT IN ('Never', 'Former', 'Current')),
        ('tb_type', 'listed', tb_type NOT IN ('Pulmonary', 'Extrapulmonary', 'Both')),
        ('drug_resistance', 'listed', drug_resistance NOT IN ('Sensitive', 'MDR', 'XDR', 'Unknown'))
    ]) AS result
    FROM patients
    UNION ALL
    SELECT 'treatments', treatment_id, unnest([
        ('patient_id', 'required', patient_id IS NULL),
        ('start_date', 'required', start_date IS NULL),
        ('regimen', 'required', regimen IS NULL),
        ('treatment_center', 'length', length(treatment_center) > 100),
        ('regimen', 'listed', regimen NOT IN ('2HRZE/4HR', '2HRZE/4HR3', 'HRZE/HRE', 'BPaL', 'BDQ/DLM/LZD', 'Other')),
        ('supporter', 'listed', supporter NOT IN ('Family', 'CHW', 'Clinic', 'None')),
        ('dot_method', 'listed', dot_method NOT IN ('In-person', 'Video DOT', 'Self-administered')),
        ('outcome', 'listed', outcome NOT IN ('Cured', 'Treatment Completed', 'Defaulted', 'Treatment Failed', 'Died',
            'Transferred Out', 'Still on Treatment'))
    ])
    FROM treatments
    UNION ALL
    SELECT 'visits', visit_id, unnest([
        ('patient_id', 'required', patient_id IS NULL),
        ('visit_date', 'required', visit_date IS NULL),
        ('visit_month', 'required', visit_month IS NULL),
        ('attendance', 'required', attendance IS NULL),
        ('visit_month', 'range', visit_month < 1 OR visit_month > 24),
        ('adherence_score', 'range', adherence_score < 0 OR adherence_score > 100),
        ('reason_absence', 'length', length(reason_absence) > 100),
        ('side_effects', 'listed', side_effects NOT IN ('None', 'Mild', 'Moderate', 'Severe'))
    ])
    FROM visits
    UNION ALL
    SELECT 'lab_results', result_id, unnest([
        ('patient_id', 'required', patient_id IS NULL),
        ('result_date', 'required', result_date IS NULL),
        ('test_month', 'listed', test_month NOT IN (0, 2, 5, 6, 8)),
        ('smear_result', 'listed', smear_result NOT IN ('Negative', '+', '++', '+++')),
        ('culture_result', 'listed', culture_result NOT IN ('Negative', 'Positive', 'Contaminated', 'Pending')),
        ('xray_result', 'listed', xray_result NOT IN ('Improved', 'Stable', 'Worsened', 'Not done'))
    ])
    FROM lab_results
)
SELECT table_name, row_id, result[1] AS column_name, result[2] AS rule, result[3] IS TRUE AS broken
FROM checks
