-- The key and the patient of every row of the registry and the prediction log.
SELECT 'patients' AS table_name, patient_id AS row_id, patient_id FROM patients
UNION ALL SELECT 'treatments', treatment_id, patient_id FROM treatments
UNION ALL SELECT 'visits', visit_id, patient_id FROM visits
UNION ALL SELECT 'lab_results', result_id, patient_id FROM lab_results
UNION ALL SELECT 'ml_predictions', prediction_id, patient_id FROM ml_predictions
