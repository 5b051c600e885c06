SELECT
    patient_id, age, sex, region, distance_km, hiv_status, alcohol_use, employment_status, risk_score,
    if(risk_score >= 0.5, 'intervene', 'monitor') AS recommendation
FROM patients
LEFT JOIN {latest_predictions} USING (patient_id)
WHERE patient_id IN (SELECT patient_id FROM record_requests WHERE request_kind = 'profile')
