SELECT
    patient_id,
    prediction_date,
    prediction_id,
    dropout_probability,
    CASE WHEN dropout_probability >= 0.7 THEN 'HIGH' WHEN dropout_probability >= 0.5 THEN 'MEDIUM' ELSE 'LOW' END
        AS risk_tier,
    top_risk_factor
FROM ml_predictions
WHERE patient_id IN (SELECT patient_id FROM patients)
QUALIFY prediction_id = max(prediction_id) OVER (PARTITION BY patient_id, prediction_date)
